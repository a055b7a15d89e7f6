WITH wanted AS (
    SELECT station_id, unnest(['no2', 'pm10', 'o3']) AS pollutant_name FROM first_listings
)
SELECT
    station_id, pollutant_name, coalesce(schools, 0) AS schools_affected,
    pollutant_name NOT IN (SELECT pollutant_name FROM readings_whitelisted) AS missing_everywhere
FROM wanted
ANTI JOIN readings_whitelisted USING (station_id, pollutant_name)
LEFT JOIN school_counts USING (station_id)
