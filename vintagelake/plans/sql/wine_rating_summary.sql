select wineid, count(*) as ratings, count(rating) as scored, count(distinct userid) as raters,
  min(rating) as min_rating, max(rating) as max_rating, avg(rating) as mean_rating,
  min(date) as first_date, max(date) as last_date
from ratings where wineid is not null group by wineid
