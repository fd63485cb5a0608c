select ABV, Acidity, Body, Country, Elaborate, Type, wine_url,
  replace(replace(Vintages, '[', ''), ']', '') as Vintages, WineID, WineName,
  Avg_Rating
from wines_table
