WITH named AS (
    SELECT c.*, lower(coalesce(pollutant_name, pollutant_code)) AS pollutant_name
    FROM passing_cells AS c LEFT JOIN pollutant_codes USING (pollutant_code)
)
SELECT
    station_id, pollutant_name, date,
    min(hour) AS first_hour, count(DISTINCT hour) AS hours_over, max(value) AS peak_value,
    coalesce(max(schools), 0) AS schools
FROM named
JOIN plausible_ranges USING (pollutant_name)
LEFT JOIN school_counts USING (station_id)
WHERE value > high
GROUP BY ALL
