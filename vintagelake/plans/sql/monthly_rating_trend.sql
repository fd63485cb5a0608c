select cast(date_trunc('month', r.date) as date) as month, w.Type as type,
  count(*) as ratings, avg(r.rating) as mean_rating
from ratings r join wines_table w on r.wineid = w.WineID
where r.date is not null group by all
