select userid, count(*) as ratings, count(distinct wineid) as wines, avg(rating) as mean_rating,
  min(date) as first_date, max(date) as last_date
from ratings where userid is not null group by userid
