select WineryID, WineryName from wineries_table
