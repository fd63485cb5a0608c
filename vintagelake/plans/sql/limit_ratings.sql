select * from ratings order by ratingid limit 2000
