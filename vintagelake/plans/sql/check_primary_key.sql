select 'wine_feed' as table_name, fetched_at, cast(wineid as varchar) as key_value, count(*) as occurrences
from wine_feed group by fetched_at, wineid having count(*) > 1 or wineid is null
union all
select 'winery_feed', fetched_at, cast(wineryid as varchar), count(*)
from winery_feed group by fetched_at, wineryid having count(*) > 1 or wineryid is null
union all
select 'rating_feed', cast(null as timestamptz), cast(ratingid as varchar), count(*)
from rating_feed group by ratingid having count(*) > 1 or ratingid is null
union all
select 'picture_feed', cast(null as timestamptz), snacks, count(*)
from picture_feed group by snacks having count(*) > 1 or snacks is null
