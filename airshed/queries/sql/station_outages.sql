WITH steps AS (
    SELECT
        station_id, pollutant_code, date + to_hours(hour) AS wall,
        lag(wall) OVER (PARTITION BY station_id, pollutant_code ORDER BY wall) + to_hours(1) AS due
    FROM readings_long
)
SELECT
    station_id, pollutant_code, due::DATE AS start_date, hour(due)::INTEGER AS start_hour,
    date_diff('hour', due, wall) AS missing_hours
FROM steps
WHERE missing_hours >= 7
