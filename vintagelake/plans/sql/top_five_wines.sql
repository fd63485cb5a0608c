select Acidity as acidity, Country as country, RegionName as region_name, Type as type,
       WineName as wine_name, wine_url, avg(ABV) as avg_abv, avg(Avg_Rating) as avg_rating
from wine_cards
where WineID in (select WineID from candidates
                 where Country = 'France'
                   and WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
                 order by Avg_Rating desc, WineID limit 5)
group by all
