, with_sel as (
  select * from wine_cards
  where WineID = (select WineID from candidates order by Avg_Rating desc, WineID limit 1)
  order by RegionName nulls first limit 1
),
matching as (
  select w.* from wine_cards w join with_sel s
    on w.Acidity is not distinct from s.Acidity and w.Country is not distinct from s.Country
   and w.RegionName is not distinct from s.RegionName and w.Type is not distinct from s.Type
   and w.WineName is not distinct from s.WineName and w.wine_url is not distinct from s.wine_url
)
select Acidity as acidity, Country as country, RegionName as region_name, Type as type,
       WineName as wine_name, wine_url, avg(ABV) as avg_abv, avg(Avg_Rating) as avg_rating
from matching group by all
