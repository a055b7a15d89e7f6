-- All stations ranked for every school.
SELECT
    school_id, station_id,
    sqrt((a.x_m - b.x_m) ^ 2 + (a.y_m - b.y_m) ^ 2) AS distance_m,
    row_number() OVER (PARTITION BY school_id ORDER BY distance_m, station_id)::INTEGER AS position
FROM school_points AS a CROSS JOIN station_points AS b
