SELECT
    school_id, pollutant_name, date,
    sum(value_mean / greatest(distance_m, 1) ^ 2)
        / sum(1 / greatest(distance_m, 1) ^ 2) AS value_agg,
    count(*) AS station_count
FROM nearest_three_stations JOIN usable_days USING (station_id)
GROUP BY ALL
