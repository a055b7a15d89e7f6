WITH neighbours AS (
    SELECT *
    FROM station_distances
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id) = 1
)
SELECT
    a.pollutant_name, least(floor(distance_m / 250) * 250, 2000)::INTEGER AS band_m,
    count(DISTINCT a.station_id) AS stations, count(*) AS days,
    avg(abs(a.value_mean - b.value_mean)) AS mae,
    sqrt(avg((a.value_mean - b.value_mean) ^ 2)) AS rmse
FROM neighbours
JOIN usable_days AS a USING (station_id)
JOIN usable_days AS b
    ON b.station_id = other_id AND b.pollutant_name = a.pollutant_name AND b.date = a.date
GROUP BY ALL
