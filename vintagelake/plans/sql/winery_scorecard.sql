select y.WineryID, y.WineryName as winery_name,
  count(a.wineid) as wines, count(w.WineID) as rated_wines, avg(w.Avg_Rating) as avg_rating,
  arg_min(w.WineID, (-w.Avg_Rating, w.WineID)) filter (where w.WineID is not null) as best_wineid
from wineries_table y
left join accepted a on a.wineryid = y.WineryID
left join wines_table w on w.WineID = a.wineid
group by y.WineryID, y.WineryName
