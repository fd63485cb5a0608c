, hist as (
  select w.Country as country, r.rating, count(*) as c
  from ratings r join wines_table w on r.wineid = w.WineID
  where r.rating is not null group by all
),
cum as (
  select *, sum(c) over (partition by country order by rating) as cum,
         sum(c) over (partition by country) as total from hist
)
select country, max(total) as ratings,
  min(rating) filter (where 2 * cum >= total) as median,
  min(rating) filter (where 10 * cum >= 9 * total) as p90
from cum group by country
