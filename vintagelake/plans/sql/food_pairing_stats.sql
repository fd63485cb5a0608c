select h.HarmonizeID, h.Harmonize as harmonize,
  (select count(*) from joined_table b where b.HarmonizeID = h.HarmonizeID) as pairings,
  (select count(distinct WineID) from joined_table b where b.HarmonizeID = h.HarmonizeID) as wines,
  (select count(*) from wines_table w where w.WineID in
     (select WineID from joined_table b where b.HarmonizeID = h.HarmonizeID)) as rated_wines,
  (select avg(Avg_Rating) from wines_table w where w.WineID in
     (select WineID from joined_table b where b.HarmonizeID = h.HarmonizeID)) as avg_rating
from harmonize_table h
