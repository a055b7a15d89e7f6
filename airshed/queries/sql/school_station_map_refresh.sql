WITH lists AS (
    SELECT row_id, dense_rank() OVER (ORDER BY list_year DESC) AS age FROM station_catalog
), sites AS (
    SELECT age, station_id, x_m, y_m
    FROM stations_clean JOIN lists USING (row_id) JOIN metres_of_degrees USING (lon, lat)
    WHERE age <= 2
    QUALIFY row_number() OVER (PARTITION BY age, station_id ORDER BY row_id) = 1
), links AS (
    SELECT school_id, age, station_id, sqrt((a.x_m - b.x_m) ^ 2 + (a.y_m - b.y_m) ^ 2) AS distance_m
    FROM school_points AS a CROSS JOIN sites AS b
    QUALIFY row_number() OVER (PARTITION BY school_id, age ORDER BY distance_m, station_id) = 1
)
SELECT
    s.school_id, o.station_id AS old_station_id, n.station_id AS new_station_id,
    o.distance_m AS old_distance_m, n.distance_m AS new_distance_m,
    o.station_id IS DISTINCT FROM n.station_id AS changed
FROM school_points AS s
LEFT JOIN links AS o ON o.school_id = s.school_id AND o.age = 2
LEFT JOIN links AS n ON n.school_id = s.school_id AND n.age = 1
