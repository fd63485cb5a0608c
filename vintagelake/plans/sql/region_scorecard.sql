select a.regionid as RegionID, count(distinct a.regionname) as spellings, count(*) as wines,
  count(w.WineID) as rated_wines, count(distinct a.country) as countries,
  avg(w.Avg_Rating) as avg_rating
from accepted a left join wines_table w on w.WineID = a.wineid
where a.regionid is not null group by a.regionid
