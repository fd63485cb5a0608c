-- Common table expressions shared by the reference queries.
-- Current wine: latest fetched_at per wineid. Accepted: current wines passing
-- the list, required, length and winery checks. Elements: one row per list
-- item (an empty list gives one null row). Food keys: 1000001.. by first
-- appearance. Star tables as the warehouse holds them. Ratings: one row per ratingid.
with
current_wines as (
  select * exclude (rn) from (
    select *, row_number() over (partition by wineid order by fetched_at desc) as rn
    from wine_feed where wineid is not null) where rn = 1
),
current_wineries as (
  select * exclude (rn) from (
    select *, row_number() over (partition by wineryid order by fetched_at desc) as rn
    from winery_feed where wineryid is not null) where rn = 1
),
known_wineries as (select distinct wineryid from winery_feed where wineryid is not null),
wine_checks as (
  select c.wineid, c.fetched_at,
    (c.harmonize is null or not regexp_full_match(c.harmonize,
      '\[\s*(?:(?:''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*(?:,\s*)?)?\]')) as bad_list,
    (c.winename is null or c.type is null or c.elaborate is null or c.abv is null
      or c.body is null or c.acidity is null or c.country is null or c.regionid is null
      or c.regionname is null or c.wineryid is null) as bad_required,
    (coalesce(length(c.winename) > 69, false) or coalesce(length(c.type) > 12, false)
      or coalesce(length(c.elaborate) > 33, false) or coalesce(length(c.body) > 17, false)
      or coalesce(length(c.acidity) > 6, false) or coalesce(length(c.code) > 2, false)
      or coalesce(length(c.country) > 14, false) or coalesce(length(c.regionname) > 68, false)
      or coalesce(length(c.url) > 31, false)) as bad_length,
    (c.wineryid is not null and k.wineryid is null) as bad_winery
  from current_wines c left join known_wineries k on c.wineryid = k.wineryid
),
quarantine as (
  select wineid, fetched_at, 'list' as reason from wine_checks where bad_list
  union all select wineid, fetched_at, 'required' from wine_checks where bad_required
  union all select wineid, fetched_at, 'length' from wine_checks where bad_length
  union all select wineid, fetched_at, 'winery' from wine_checks where bad_winery
),
accepted as (
  select * from current_wines where wineid not in (select wineid from quarantine)
),
item_lists as (
  select wineid, list_transform(regexp_extract_all(harmonize, '''[^'']*''|"[^"]*"'),
                                lambda x: substr(x, 2, length(x) - 2)) as items
  from accepted
),
elements as (
  select wineid, cast(unnest(generate_series(0, len(items) - 1)) as integer) as position,
         unnest(items) as food
  from item_lists where len(items) > 0
  union all
  select wineid, cast(null as integer), cast(null as varchar) from item_lists where len(items) = 0
),
first_seen as (
  select food, min(wineid) as first_wineid from elements group by food
),
first_pos as (
  select e.food, e.wineid as first_wineid, min(coalesce(e.position, 0)) as first_position
  from elements e join first_seen f
    on e.wineid = f.first_wineid and e.food is not distinct from f.food
  group by e.food, e.wineid
),
food_keys as (
  select cast(1000000 + row_number() over (order by first_wineid, first_position) as bigint)
           as HarmonizeID, food as Harmonize
  from first_pos
),
harmonize_table as (
  select k.HarmonizeID, k.Harmonize, p.url as harmonize_url
  from food_keys k join picture_feed p on k.Harmonize = p.snacks
),
joined_table as (
  select e.wineid as WineID, a.regionid as RegionID, a.wineryid as WineryID, h.HarmonizeID
  from elements e join harmonize_table h on e.food = h.Harmonize
  join accepted a on e.wineid = a.wineid
),
regions_table as (
  select distinct regionid as RegionID, regionname as RegionName from accepted
),
wineries_table as (
  select wineryid as WineryID, wineryname as WineryName from current_wineries
  where wineryname is not null
),
ratings as (
  select * exclude (rn) from (
    select *, row_number() over (partition by ratingid) as rn from rating_feed) where rn = 1
),
rating_averages as (
  select wineid, count(rating) as ratings,
    cast((20 * sum(cast(round(rating * 10) as bigint)) + count(rating))
         // (2 * count(rating)) as double) / 100 as avg_rating
  from ratings where wineid is not null and rating is not null group by wineid
),
wines_table as (
  select cast(a.abv as double) as ABV, a.acidity as Acidity, a.body as Body,
    a.country as Country, a.elaborate as Elaborate, a.type as Type, a.url as wine_url,
    a.vintages as Vintages, a.wineid as WineID, a.winename as WineName,
    r.avg_rating as Avg_Rating
  from accepted a join rating_averages r on a.wineid = r.wineid
),
candidates as (
  select * from wines_table where WineID in (select WineID from joined_table)
),
wine_regions as (
  select distinct b.WineID, r.RegionName
  from (select distinct WineID, RegionID from joined_table) b
  join regions_table r on b.RegionID = r.RegionID
),
wine_foods as (
  select distinct b.WineID, h.Harmonize
  from joined_table b join harmonize_table h on b.HarmonizeID = h.HarmonizeID
),
wine_cards as (
  select c.*, r.RegionName from candidates c join wine_regions r on c.WineID = r.WineID
)
