select ratingid, any_value(userid) as userid, any_value(wineid) as wineid,
  any_value(vintage) as vintage, any_value(rating) as rating, any_value(date) as date,
  count(*) as copies
from rating_feed group by ratingid
