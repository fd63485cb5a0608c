select 'wines_table' as table_name, count(*) as row_count from wines_table
union all select 'wineries_table', count(*) from wineries_table
union all select 'regions_table', count(*) from regions_table
union all select 'harmonize_table', count(*) from harmonize_table
union all select 'joined_table', count(*) from joined_table
