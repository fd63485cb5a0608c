select WineName as wine_name, count(*) as wines, count(distinct Country) as countries,
       max(Avg_Rating) as max_rating
from wines_table group by WineName having count(*) >= 2
