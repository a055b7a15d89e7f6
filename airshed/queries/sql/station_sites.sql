WITH listings AS (
    SELECT station_id, count(*) AS catalog_rows, count(DISTINCT (lon, lat)) AS positions
    FROM stations_clean
    GROUP BY station_id
), codes AS (
    SELECT station_id, string_agg(pollutant_code, ',' ORDER BY pollutant_code) AS listed
    FROM listed_instruments
    GROUP BY station_id
)
SELECT station_id, lon, lat, x_m, y_m, catalog_rows, positions, coalesce(listed, '') AS listed_codes
FROM first_listings
JOIN station_points USING (station_id)
JOIN listings USING (station_id)
LEFT JOIN codes USING (station_id)
