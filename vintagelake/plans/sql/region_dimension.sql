select RegionID, RegionName from regions_table
