WITH high_days AS (
    SELECT
        *,
        date - row_number() OVER (PARTITION BY station_id, pollutant_name ORDER BY date)::INTEGER
            AS spell
    FROM usable_days JOIN daily_limits USING (pollutant_name)
    WHERE round(value_mean, 9) > guideline
)
SELECT
    station_id, pollutant_name, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    max(value_mean) AS peak_value, coalesce(max(schools), 0) AS schools
FROM high_days LEFT JOIN school_counts USING (station_id)
GROUP BY station_id, pollutant_name, spell
HAVING count(*) >= 3
