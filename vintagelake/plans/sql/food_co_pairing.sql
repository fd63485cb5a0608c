, pairs as (select distinct WineID, HarmonizeID from joined_table)
select a.HarmonizeID as food_a, b.HarmonizeID as food_b, count(*) as wines
from pairs a join pairs b on a.WineID = b.WineID and a.HarmonizeID < b.HarmonizeID
group by all
