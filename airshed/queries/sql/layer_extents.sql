WITH layers AS (
    SELECT 'schools' AS layer, lon, lat FROM schools_clean
    UNION ALL
    SELECT 'stations', lon, lat FROM station_map_features
    UNION ALL
    SELECT 'place:' || layer_name, lon, lat FROM place_layers_import WHERE status = 'ok'
)
SELECT
    layer, count(*) AS points,
    min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat,
    count(*) FILTER (NOT (lon BETWEEN -1 AND 3.5 AND lat BETWEEN 40 AND 42.5)) AS outside_points,
    outside_points = 0 AS inside
FROM layers
GROUP BY layer
