select distinct Country as country from candidates
where WineID in (select WineID from candidates
                 where Country = 'France'
                   and WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
                 order by Avg_Rating desc, WineID limit 1)
