SELECT station_id, count(*) AS schools
FROM school_station_map
WHERE station_id IS NOT NULL
GROUP BY station_id
