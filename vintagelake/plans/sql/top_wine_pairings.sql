select distinct h.Harmonize as harmonize, h.harmonize_url
from joined_table b join harmonize_table h on b.HarmonizeID = h.HarmonizeID
where b.WineID in (select WineID from candidates
                   where Country = 'France'
                     and WineID in (select WineID from wine_foods where Harmonize = 'Poultry')
                   order by Avg_Rating desc, WineID limit 1)
  and h.Harmonize = 'Poultry'
