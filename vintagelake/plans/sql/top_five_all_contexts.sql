, type_values as (select 'all' as v union select distinct Type from candidates),
country_values as (select 'all' as v union select distinct Country from candidates),
food_values as (select 'all' as v union select distinct Harmonize from wine_foods
                where WineID in (select WineID from candidates)),
contexts as (
  select t.v as type_filter, c.v as country_filter, f.v as food_filter
  from type_values t, country_values c, food_values f
),
matches as (
  select x.type_filter, x.country_filter, x.food_filter, w.WineID, w.Avg_Rating
  from contexts x join candidates w
    on (x.type_filter = 'all' or w.Type = x.type_filter)
   and (x.country_filter = 'all' or w.Country = x.country_filter)
  where x.food_filter = 'all' or exists (select 1 from wine_foods f
        where f.WineID = w.WineID and f.Harmonize = x.food_filter)
)
select * from (
  select type_filter, country_filter, food_filter,
         cast(row_number() over (partition by type_filter, country_filter, food_filter
                                 order by Avg_Rating desc, WineID) as integer) as rank,
         WineID, Avg_Rating
  from matches) where rank <= 5
