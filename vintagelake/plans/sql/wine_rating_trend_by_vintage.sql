select wineid, vintage_year, n as ratings, s / (10.0 * n) as mean_rating,
  wine_s / (10.0 * wine_n) as wine_mean,
  case when s * wine_n = wine_s * n then 0.0 else s / (10.0 * n) - wine_s / (10.0 * wine_n) end as difference,
  s * wine_n > wine_s * n as above_average
from (
  select wineid, vintage_year, n, s, sum(n) over wine as wine_n, sum(s) over wine as wine_s
  from (
    select wineid, case when regexp_full_match(vintage, '[0-9]{4}') then cast(vintage as integer) end as vintage_year,
      count(*) as n, cast(sum(cast(round(rating * 10) as bigint)) as bigint) as s
    from ratings where wineid is not null and rating is not null group by all
  ) window wine as (partition by wineid)
) where vintage_year is not null
