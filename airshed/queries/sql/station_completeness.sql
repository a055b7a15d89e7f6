WITH days AS (
    SELECT station_id, pollutant_code, date, count(*) AS hours FROM readings_long GROUP BY ALL
), delivered AS (
    SELECT station_id, pollutant_code, sum(hours) AS hours, count(*) FILTER (hours >= 18) AS covered
    FROM days
    GROUP BY ALL
)
SELECT
    station_id, pollutant_code,
    CASE
        WHEN d.station_id IS NULL THEN 'listed_only'
        WHEN l.station_id IS NULL THEN 'delivered_only'
        ELSE 'both'
    END AS status,
    coalesce(hours, 0)::BIGINT AS valid_hours,
    coalesce(covered, 0) AS covered_days,
    coalesce(hours / (24 * (SELECT max(date) - min(date) + 1 FROM days)) * 100, 0) AS capture_pct
FROM listed_instruments AS l FULL JOIN delivered AS d USING (station_id, pollutant_code)
