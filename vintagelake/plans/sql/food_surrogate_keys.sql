select HarmonizeID, Harmonize from food_keys
