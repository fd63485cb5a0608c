select wineid, total, cast(rank() over (order by total desc) as integer) as rank from (
  select wineid, cast(sum(cast(round(rating * 10) as bigint)) / 10 as decimal(20, 1)) as total
  from ratings where wineid is not null and rating is not null group by wineid)
