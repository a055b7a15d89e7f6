WITH orphans AS (
    SELECT station_id, count(*) AS readings, min(date) AS first_date, max(date) AS last_date
    FROM readings_whitelisted ANTI JOIN stations_clean USING (station_id)
    GROUP BY station_id
)
SELECT
    *,
    if(
        EXISTS (FROM station_catalog WHERE $trim(estacio) = o.station_id),
        'bad_coordinates', 'not_listed'
    ) AS reason,
    (
        SELECT min(s.station_id)
        FROM stations_clean AS s
        WHERE ltrim(s.station_id, '0') = ltrim(o.station_id, '0')
    ) AS likely_station_id
FROM orphans AS o
