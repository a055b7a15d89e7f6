SELECT r.*
FROM readings_whitelisted AS r JOIN plausible_ranges USING (pollutant_name)
WHERE value BETWEEN low AND high
