WITH measuring AS (
    SELECT DISTINCT station_id, pollutant_name FROM station_daily WHERE coverage_pct >= 75
)
SELECT school_id, pollutant_name, station_id, distance_m, position = 1 AS is_nearest_overall
FROM school_distances JOIN measuring USING (station_id)
QUALIFY row_number() OVER (PARTITION BY school_id, pollutant_name ORDER BY position) = 1
