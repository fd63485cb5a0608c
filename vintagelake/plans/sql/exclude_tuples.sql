, excluded as (
  select RegionName, Type, WineName from wine_cards
  where WineID in (select WineID from candidates order by Avg_Rating desc, WineID limit 3)
)
select w.WineID, w.RegionName, w.Type, w.WineName from wine_cards w
where not exists (select 1 from excluded x
  where x.RegionName is not distinct from w.RegionName and x.Type is not distinct from w.Type
    and x.WineName is not distinct from w.WineName)
