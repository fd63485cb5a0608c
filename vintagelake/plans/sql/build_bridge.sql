select WineID, RegionID, WineryID, HarmonizeID from joined_table
