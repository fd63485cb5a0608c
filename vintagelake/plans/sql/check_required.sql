select 'wine_feed' as table_name, wineid as key, c as column_name from (
  select wineid, unnest([
    case when winename is null then 'winename' end, case when type is null then 'type' end,
    case when elaborate is null then 'elaborate' end, case when abv is null then 'abv' end,
    case when body is null then 'body' end, case when acidity is null then 'acidity' end,
    case when country is null then 'country' end, case when regionid is null then 'regionid' end,
    case when regionname is null then 'regionname' end,
    case when wineryid is null then 'wineryid' end,
    case when harmonize is null then 'harmonize' end]) as c
  from current_wines) where c is not null
union all
select 'winery_feed', wineryid, 'wineryname' from current_wineries where wineryname is null
