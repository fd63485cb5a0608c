, keyed as (
  select wineryid, lower(trim(regexp_replace(nfc_normalize(wineryname), '\s+', ' ', 'g'))) as name_key
  from current_wineries where wineryname is not null
)
select name_key, count(distinct wineryid) as ids, list_sort(list(distinct wineryid)) as wineryids
from keyed group by name_key having count(distinct wineryid) >= 2
