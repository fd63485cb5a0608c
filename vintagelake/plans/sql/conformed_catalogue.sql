, texts as (
  select wineid, type, country, regionid, regionname,
    trim(regexp_replace(nfc_normalize(type), '\s+', ' ', 'g')) as t,
    trim(regexp_replace(nfc_normalize(country), '\s+', ' ', 'g')) as c,
    trim(regexp_replace(nfc_normalize(regionname), '\s+', ' ', 'g')) as r
  from current_wines
),
types as (
  select lower(t) as value, t from texts where t is not null group by lower(t), t
  qualify row_number() over (partition by lower(t) order by count(*) desc, t) = 1
),
countries as (
  select lower(c) as value, c from texts where c is not null group by lower(c), c
  qualify row_number() over (partition by lower(c) order by count(*) desc, c) = 1
),
regions as (
  select regionid, r from texts where r is not null and regionid is not null group by regionid, r
  qualify row_number() over (partition by regionid order by count(*) desc, r) = 1
),
conformed as (
  select x.*, types.t as new_type, countries.c as new_country,
    case when x.regionname is not null then coalesce(regions.r, x.r) end as new_region
  from texts x left join types on lower(x.t) = types.value left join countries on lower(x.c) = countries.value
    left join regions on x.regionid = regions.regionid
)
select wineid, new_type as type, new_country as country, regionid, new_region as regionname,
  list_filter([case when country <> new_country then 'country' end,
    case when regionname <> new_region then 'regionname' end,
    case when type <> new_type then 'type' end], lambda x: x is not null) as changed_columns
from conformed
