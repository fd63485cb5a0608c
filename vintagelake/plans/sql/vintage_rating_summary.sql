select wineid, vintage, count(rating) as ratings,
  cast((20 * sum(cast(round(rating * 10) as bigint)) + count(rating))
       // (2 * count(rating)) as double) / 100 as avg_rating
from ratings where wineid is not null and rating is not null group by wineid, vintage
