, nodes as (
  select wineryid, 'n:' || lower(trim(regexp_replace(nfc_normalize(wineryname), '\s+', ' ', 'g'))) as node
  from current_wineries where wineryname is not null
  union all
  select wineryid, 'h:' || regexp_replace(lower(split_part(split_part(website, '://', 2), '/', 1)), '^www\.', '')
  from current_wineries where website like '%://%'
),
links as (
  select distinct a.wineryid as a, b.wineryid as b from nodes a join nodes b on a.node = b.node
  union select wineryid, wineryid from current_wineries
),
groups as (
  select a as wineryid, min(b) as group_id from (
    with recursive reach(a, b) as (
      select a, b from links
      union
      select r.a, l.b from reach r join links l on r.b = l.a
    ) select * from reach) group by a
)
select wineryid, group_id, count(*) over (partition by group_id) as group_size from groups
