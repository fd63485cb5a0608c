select Country as country, Type as type, count(*) as wines, avg(ABV) as avg_abv,
       avg(Avg_Rating) as avg_rating, arg_min(WineID, (-Avg_Rating, WineID)) as best_wineid
from wines_table group by Country, Type
