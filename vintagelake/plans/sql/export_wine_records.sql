select abv, acidity, body, code, country, elaborate, grapes, harmonize, regionid, regionname, type, url, vintages, wineid, winename, wineryid from current_wines
