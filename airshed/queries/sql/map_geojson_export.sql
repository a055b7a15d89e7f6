SELECT
    'schools' AS layer, school_id AS id, lon, lat, NULL AS name, value_week, fill_color, radius
FROM school_markers
UNION ALL BY NAME
SELECT 'stations' AS layer, station_id AS id, lon, lat, name FROM station_map_features
