, cells as (
  select 'wine_feed' as t, cast(wineid as varchar) as k, fetched_at as f,
    unnest([{'c': 'winename', 'v': winename, 'n': 69}, {'c': 'type', 'v': type, 'n': 12},
            {'c': 'elaborate', 'v': elaborate, 'n': 33}, {'c': 'body', 'v': body, 'n': 17},
            {'c': 'acidity', 'v': acidity, 'n': 6}, {'c': 'code', 'v': code, 'n': 2},
            {'c': 'country', 'v': country, 'n': 14}, {'c': 'regionname', 'v': regionname, 'n': 68},
            {'c': 'url', 'v': url, 'n': 31}]) as x
  from wine_feed
  union all
  select 'winery_feed', cast(wineryid as varchar), fetched_at,
    unnest([{'c': 'wineryname', 'v': wineryname, 'n': 255}, {'c': 'website', 'v': website, 'n': 90}])
  from winery_feed
  union all
  select 'rating_feed', cast(ratingid as varchar), cast(null as timestamptz),
    unnest([{'c': 'vintage', 'v': vintage, 'n': 255}])
  from rating_feed
  union all
  select 'picture_feed', snacks, cast(null as timestamptz),
    unnest([{'c': 'snacks', 'v': snacks, 'n': 16}, {'c': 'url', 'v': url, 'n': 31}])
  from picture_feed
)
select distinct t as table_name, k as key_value, f as fetched_at, x.c as column_name,
  cast(length(x.v) as integer) as length, cast(x.n as integer) as max_length
from cells where length(x.v) > x.n
