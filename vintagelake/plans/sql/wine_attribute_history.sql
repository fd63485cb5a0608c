, d as (select distinct * from wine_feed where wineid is not null),
lagged as (
  select *, row_number() over w as n,
    lag(winename) over w as p_winename, lag(type) over w as p_type,
    lag(elaborate) over w as p_elaborate, lag(grapes) over w as p_grapes, lag(abv) over w as p_abv,
    lag(body) over w as p_body, lag(acidity) over w as p_acidity, lag(vintages) over w as p_vintages,
    lag(harmonize) over w as p_harmonize, lag(wineryid) over w as p_wineryid,
    lag(code) over w as p_code, lag(country) over w as p_country,
    lag(regionid) over w as p_regionid, lag(regionname) over w as p_regionname,
    lag(url) over w as p_url
  from d window w as (partition by wineid order by fetched_at)
),
diffs as (
  select wineid, fetched_at, n, list_filter([
    case when abv is distinct from p_abv then 'abv' end,
    case when acidity is distinct from p_acidity then 'acidity' end,
    case when body is distinct from p_body then 'body' end,
    case when code is distinct from p_code then 'code' end,
    case when country is distinct from p_country then 'country' end,
    case when elaborate is distinct from p_elaborate then 'elaborate' end,
    case when grapes is distinct from p_grapes then 'grapes' end,
    case when harmonize is distinct from p_harmonize then 'harmonize' end,
    case when regionid is distinct from p_regionid then 'regionid' end,
    case when regionname is distinct from p_regionname then 'regionname' end,
    case when type is distinct from p_type then 'type' end,
    case when url is distinct from p_url then 'url' end,
    case when vintages is distinct from p_vintages then 'vintages' end,
    case when winename is distinct from p_winename then 'winename' end,
    case when wineryid is distinct from p_wineryid then 'wineryid' end], lambda x: x is not null) as cols
  from lagged
)
, changes as (
  select wineid, fetched_at,
    case when n = 1 then 'new' when len(cols) > 0 then 'changed' else 'same' end as change
  from diffs
),
starts as (
  select c.wineid, c.fetched_at, d.winename, d.type, d.abv, d.vintages, d.harmonize, d.wineryid,
         d.country, d.regionid, d.url
  from changes c join d on c.wineid = d.wineid and c.fetched_at = d.fetched_at
  where c.change <> 'same'
)
select wineid,
  cast(row_number() over (partition by wineid order by fetched_at) as integer) as version,
  fetched_at as valid_from,
  lead(fetched_at) over (partition by wineid order by fetched_at) as valid_to,
  lead(fetched_at) over (partition by wineid order by fetched_at) is null as is_current,
  winename, type, abv, vintages, harmonize, wineryid, country, regionid, url
from starts
