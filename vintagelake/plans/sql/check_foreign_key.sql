select 'wine_feed' as child_table, wineid as child_key, wineryid as missing_key
from current_wines where wineryid is not null
  and wineryid not in (select wineryid from winery_feed where wineryid is not null)
union all
select 'rating_feed', ratingid, wineid from ratings where wineid is not null
  and wineid not in (select wineid from wine_feed where wineid is not null)
