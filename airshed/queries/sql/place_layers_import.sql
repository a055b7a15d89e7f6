SELECT
    feature_id, layer_name, status,
    if(status = 'ok', coalesce(d.lon, x), NULL) AS lon,
    if(status = 'ok', coalesce(d.lat, y), NULL) AS lat
FROM decoded_places LEFT JOIN degrees_of_metres AS d ON x = x_m AND y = y_m
