SELECT
    count(station_id) AS schools_mapped, count(DISTINCT station_id) AS stations_used,
    quantile_cont(distance_m, 0.5) AS median_m, quantile_cont(distance_m, 0.95) AS p95_m,
    max(distance_m) AS max_m
FROM school_station_map
