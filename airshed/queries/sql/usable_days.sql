SELECT d.*
FROM station_daily AS d JOIN plausible_ranges USING (pollutant_name)
WHERE coverage_pct >= 75 AND value_mean BETWEEN low AND high
