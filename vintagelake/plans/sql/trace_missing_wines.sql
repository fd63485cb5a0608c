, rated as (select wineid, count(*) as n from ratings where wineid is not null group by wineid)
select wineid,
  case when wineid not in (select wineid from current_wines) then 'unknown'
    when wineid in (select wineid from quarantine) then 'quarantined'
    when wineid not in (select WineID from wines_table) then 'unrated'
    when wineid not in (select WineID from candidates) then 'unpaired'
    else 'shown' end as outcome,
  coalesce(n, 0) as ratings
from (select wineid from current_wines union select wineid from rated) left join rated using (wineid)
