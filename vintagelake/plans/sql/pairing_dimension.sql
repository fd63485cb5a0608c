select HarmonizeID, Harmonize, harmonize_url from harmonize_table
