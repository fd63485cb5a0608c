-- One row per feed column: rows, nulls, distinct values, text lengths.
select 'wine_feed' as table_name, 'wineid' as column_name, count(*) as rows, count(*) - count("wineid") as nulls, count(distinct "wineid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'winename' as column_name, count(*) as rows, count(*) - count("winename") as nulls, count(distinct "winename") as distinct_values, cast(min(length("winename")) as integer) as min_length, cast(max(length("winename")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'type' as column_name, count(*) as rows, count(*) - count("type") as nulls, count(distinct "type") as distinct_values, cast(min(length("type")) as integer) as min_length, cast(max(length("type")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'elaborate' as column_name, count(*) as rows, count(*) - count("elaborate") as nulls, count(distinct "elaborate") as distinct_values, cast(min(length("elaborate")) as integer) as min_length, cast(max(length("elaborate")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'grapes' as column_name, count(*) as rows, count(*) - count("grapes") as nulls, count(distinct "grapes") as distinct_values, cast(min(length("grapes")) as integer) as min_length, cast(max(length("grapes")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'abv' as column_name, count(*) as rows, count(*) - count("abv") as nulls, count(distinct "abv") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'body' as column_name, count(*) as rows, count(*) - count("body") as nulls, count(distinct "body") as distinct_values, cast(min(length("body")) as integer) as min_length, cast(max(length("body")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'acidity' as column_name, count(*) as rows, count(*) - count("acidity") as nulls, count(distinct "acidity") as distinct_values, cast(min(length("acidity")) as integer) as min_length, cast(max(length("acidity")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'vintages' as column_name, count(*) as rows, count(*) - count("vintages") as nulls, count(distinct "vintages") as distinct_values, cast(min(length("vintages")) as integer) as min_length, cast(max(length("vintages")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'harmonize' as column_name, count(*) as rows, count(*) - count("harmonize") as nulls, count(distinct "harmonize") as distinct_values, cast(min(length("harmonize")) as integer) as min_length, cast(max(length("harmonize")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'wineryid' as column_name, count(*) as rows, count(*) - count("wineryid") as nulls, count(distinct "wineryid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'code' as column_name, count(*) as rows, count(*) - count("code") as nulls, count(distinct "code") as distinct_values, cast(min(length("code")) as integer) as min_length, cast(max(length("code")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'country' as column_name, count(*) as rows, count(*) - count("country") as nulls, count(distinct "country") as distinct_values, cast(min(length("country")) as integer) as min_length, cast(max(length("country")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'regionid' as column_name, count(*) as rows, count(*) - count("regionid") as nulls, count(distinct "regionid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'regionname' as column_name, count(*) as rows, count(*) - count("regionname") as nulls, count(distinct "regionname") as distinct_values, cast(min(length("regionname")) as integer) as min_length, cast(max(length("regionname")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'url' as column_name, count(*) as rows, count(*) - count("url") as nulls, count(distinct "url") as distinct_values, cast(min(length("url")) as integer) as min_length, cast(max(length("url")) as integer) as max_length from wine_feed
union all
select 'wine_feed' as table_name, 'fetched_at' as column_name, count(*) as rows, count(*) - count("fetched_at") as nulls, count(distinct "fetched_at") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from wine_feed
union all
select 'winery_feed' as table_name, 'wineryid' as column_name, count(*) as rows, count(*) - count("wineryid") as nulls, count(distinct "wineryid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from winery_feed
union all
select 'winery_feed' as table_name, 'wineryname' as column_name, count(*) as rows, count(*) - count("wineryname") as nulls, count(distinct "wineryname") as distinct_values, cast(min(length("wineryname")) as integer) as min_length, cast(max(length("wineryname")) as integer) as max_length from winery_feed
union all
select 'winery_feed' as table_name, 'website' as column_name, count(*) as rows, count(*) - count("website") as nulls, count(distinct "website") as distinct_values, cast(min(length("website")) as integer) as min_length, cast(max(length("website")) as integer) as max_length from winery_feed
union all
select 'winery_feed' as table_name, 'fetched_at' as column_name, count(*) as rows, count(*) - count("fetched_at") as nulls, count(distinct "fetched_at") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from winery_feed
union all
select 'rating_feed' as table_name, 'ratingid' as column_name, count(*) as rows, count(*) - count("ratingid") as nulls, count(distinct "ratingid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from rating_feed
union all
select 'rating_feed' as table_name, 'userid' as column_name, count(*) as rows, count(*) - count("userid") as nulls, count(distinct "userid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from rating_feed
union all
select 'rating_feed' as table_name, 'wineid' as column_name, count(*) as rows, count(*) - count("wineid") as nulls, count(distinct "wineid") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from rating_feed
union all
select 'rating_feed' as table_name, 'vintage' as column_name, count(*) as rows, count(*) - count("vintage") as nulls, count(distinct "vintage") as distinct_values, cast(min(length("vintage")) as integer) as min_length, cast(max(length("vintage")) as integer) as max_length from rating_feed
union all
select 'rating_feed' as table_name, 'rating' as column_name, count(*) as rows, count(*) - count("rating") as nulls, count(distinct "rating") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from rating_feed
union all
select 'rating_feed' as table_name, 'date' as column_name, count(*) as rows, count(*) - count("date") as nulls, count(distinct "date") as distinct_values, cast(null as integer) as min_length, cast(null as integer) as max_length from rating_feed
union all
select 'picture_feed' as table_name, 'snacks' as column_name, count(*) as rows, count(*) - count("snacks") as nulls, count(distinct "snacks") as distinct_values, cast(min(length("snacks")) as integer) as min_length, cast(max(length("snacks")) as integer) as max_length from picture_feed
union all
select 'picture_feed' as table_name, 'url' as column_name, count(*) as rows, count(*) - count("url") as nulls, count(distinct "url") as distinct_values, cast(min(length("url")) as integer) as min_length, cast(max(length("url")) as integer) as max_length from picture_feed
