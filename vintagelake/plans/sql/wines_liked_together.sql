, likes as (
  select distinct userid, wineid from ratings
  where userid is not null and rating >= 4.0 and wineid in (select WineID from wines_table)
),
users as (select wineid, count(*) as n from likes group by wineid),
shared as (
  select a.wineid as w, b.wineid as v, count(*) as s
  from likes a join likes b on a.userid = b.userid and a.wineid <> b.wineid
  group by 1, 2 having count(*) >= 3
),
ranked as (
  select w, v, s, s / (x.n + y.n - s) as similarity,
    row_number() over (partition by w order by s / (x.n + y.n - s) desc, v) as rank
  from shared join users x on x.wineid = w join users y on y.wineid = v
)
select w as wineid, cast(rank as integer) as rank, v as liked_wineid, s as shared_users, similarity
from ranked where rank <= 5
