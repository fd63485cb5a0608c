, sets as (select distinct WineID, HarmonizeID from joined_table),
sizes as (select WineID, count(*) as n from sets group by WineID),
inter as (
  select a.WineID as w, b.WineID as v, count(*) as i
  from sets a join sets b on a.HarmonizeID = b.HarmonizeID and a.WineID <> b.WineID
  group by 1, 2
),
scored as (
  select x.w, x.v, x.i / (sa.n + sb.n - x.i) as similarity
  from inter x join sizes sa on sa.WineID = x.w join sizes sb on sb.WineID = x.v
)
select w as wineid, v as similar_wineid, rank, similarity from (
  select *, cast(row_number() over (partition by w order by similarity desc, v) as integer) as rank
  from scored) where rank <= 5
