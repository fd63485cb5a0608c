select WineName as wine_name, max(Avg_Rating) as max_rating from wines_table group by WineName
