WITH members AS (
    SELECT station_id, date + to_hours(hour + unnest(range(8))) AS window_end, value
    FROM readings_long JOIN plausible_ranges ON pollutant_name = 'o3'
    WHERE pollutant_code = '9' AND value BETWEEN low AND high
), means AS (
    SELECT station_id, window_end, avg(value) AS value
    FROM members
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT station_id, window_end::DATE AS date, count(*) AS valid_windows, max(value) AS max_8h
FROM means
GROUP BY ALL
HAVING count(*) >= 18
