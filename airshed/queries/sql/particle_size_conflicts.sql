SELECT
    station_id, a.pollutant_name AS finer, b.pollutant_name AS coarser,
    count(*) AS days_compared,
    count(*) FILTER (round(a.value_mean - b.value_mean * 1.25, 9) > 0) AS days_in_conflict,
    sum(a.value_mean) / nullif(sum(b.value_mean), 0) AS mass_ratio
FROM usable_days AS a JOIN usable_days AS b USING (station_id, date)
WHERE (a.pollutant_name, b.pollutant_name) IN (('pm1', 'pm25'), ('pm1', 'pm10'), ('pm25', 'pm10'))
GROUP BY ALL
