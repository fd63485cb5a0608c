select Acidity as acidity, Country as country, RegionName as region_name, Type as type,
       WineName as wine_name, wine_url, count(distinct WineID) as wines,
       avg(ABV) as avg_abv, avg(Avg_Rating) as avg_rating
from wine_cards group by all
