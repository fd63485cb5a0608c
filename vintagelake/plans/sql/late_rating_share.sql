, seen as (
  select ratingid, date,
    max(date) over (order by ratingid rows between unbounded preceding and 1 preceding) as latest
  from ratings where date is not null
)
select cast(date_trunc('month', date) as date) as month, count(*) as ratings,
  sum(case when latest is not null and date < latest - interval 7 day then 1 else 0 end) as late,
  sum(case when latest is not null and date < latest - interval 7 day then 1 else 0 end) / count(*) as share
from seen group by 1
