, counts as (
  select w.Country as country, cast(least(floor(r.rating), 4) as integer) as bucket,
         count(*) as ratings
  from ratings r join wines_table w on r.wineid = w.WineID
  where r.rating is not null group by all
)
select country, bucket, ratings, ratings / sum(ratings) over (partition by country) as share
from counts
