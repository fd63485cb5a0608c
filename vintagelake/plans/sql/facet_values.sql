select distinct 'type' as facet, Type as value from candidates
where Country = 'France' and WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
union
select distinct 'country', Country from candidates
where WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
union
select distinct 'food', f.Harmonize from candidates c join wine_foods f on c.WineID = f.WineID
where c.Country = 'France'
