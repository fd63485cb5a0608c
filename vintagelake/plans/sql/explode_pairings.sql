select wineid, position, food from elements
