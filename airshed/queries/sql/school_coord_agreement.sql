SELECT
    row_id, d.lon AS utm_lon, d.lat AS utm_lat,
    CASE WHEN is_direct THEN 'direct' WHEN is_swapped THEN 'swapped' ELSE 'none' END AS geo_order,
    m.x_m AS geo_x_m, m.y_m AS geo_y_m,
    sqrt((m.x_m - utm_x) ^ 2 + (m.y_m - utm_y) ^ 2) > 100 AS disagrees
FROM directory_points
JOIN degrees_of_metres AS d ON d.x_m = utm_x AND d.y_m = utm_y
LEFT JOIN metres_of_degrees AS m
    ON m.lon = CASE WHEN is_direct THEN geo_x WHEN is_swapped THEN geo_y END
    AND m.lat = CASE WHEN is_direct THEN geo_y WHEN is_swapped THEN geo_x END
