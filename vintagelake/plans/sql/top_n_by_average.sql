select cast(row_number() over (order by Avg_Rating desc, WineID) as integer) as rank,
       WineID, Avg_Rating
from (select WineID, Avg_Rating from candidates
      where Country = 'France'
        and WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
      order by Avg_Rating desc, WineID limit 5)
