SELECT
    a.station_id, b.station_id AS other_id,
    sqrt((a.x_m - b.x_m) ^ 2 + (a.y_m - b.y_m) ^ 2) AS distance_m
FROM station_points AS a JOIN station_points AS b ON a.station_id <> b.station_id
