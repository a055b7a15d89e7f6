SELECT
    coalesce(lower($trim(clas_2)), '') AS station_type, pollutant_name,
    isodow(date) >= 6 AS weekend, hour,
    count(*) AS readings, count(DISTINCT station_id) AS stations,
    avg(value) AS value_mean, median(value) AS value_median
FROM plausible_readings JOIN first_listings USING (station_id)
GROUP BY ALL
