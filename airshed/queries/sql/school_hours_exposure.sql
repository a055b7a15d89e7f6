WITH lessons AS (
    SELECT *
    FROM plausible_readings
    WHERE isodow(date) <= 5 AND hour BETWEEN 9 AND 16
    QUALIFY count(*) OVER (PARTITION BY station_id, pollutant_name, date) >= 6
)
SELECT
    school_id, pollutant_name, year_week,
    count(DISTINCT date) AS days, count(*) AS readings,
    avg(value) AS value_mean, max(value) AS peak_value
FROM school_station_map JOIN lessons USING (station_id) JOIN calendar_weeks USING (date)
GROUP BY ALL
