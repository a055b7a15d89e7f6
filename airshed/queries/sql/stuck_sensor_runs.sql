WITH runs AS (
    SELECT
        station_id, pollutant_code, value, date + to_hours(hour) AS wall,
        wall - to_hours(
            row_number() OVER (PARTITION BY station_id, pollutant_code, value ORDER BY wall)
        ) AS run
    FROM readings_long
)
SELECT
    station_id, pollutant_code, min(wall)::DATE AS start_date,
    hour(min(wall))::INTEGER AS start_hour, count(*) AS hours, value
FROM runs
GROUP BY station_id, pollutant_code, value, run
HAVING count(*) >= 12
