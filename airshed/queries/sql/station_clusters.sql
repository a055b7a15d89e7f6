WITH RECURSIVE reach (station_id, reached) AS (
    SELECT station_id, station_id FROM first_listings
    UNION
    SELECT r.station_id, other_id
    FROM reach AS r JOIN station_distances AS d ON d.station_id = reached AND distance_m <= 500
), members AS (
    SELECT station_id, min(reached) AS cluster_id FROM reach GROUP BY station_id
)
SELECT
    station_id, cluster_id, count(*) OVER same AS cluster_size,
    avg(lon) OVER same AS centre_lon, avg(lat) OVER same AS centre_lat
FROM members JOIN first_listings USING (station_id)
WINDOW same AS (PARTITION BY cluster_id)
