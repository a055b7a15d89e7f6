WITH days AS (
    SELECT *,
        median(nullif(value_mean, 0)) OVER (PARTITION BY station_id, pollutant_name) AS usual_value
    FROM station_daily
)
SELECT
    station_id, pollutant_name, date, value_mean AS value_agg, usual_value,
    value_mean / usual_value AS ratio, coverage_pct,
    if(value_mean < low, 'below_min', if(value_mean > high, 'above_max', 'ok')) AS qc_flag,
    coalesce(schools, 0) AS schools
FROM days JOIN plausible_ranges USING (pollutant_name) LEFT JOIN school_counts USING (station_id)
WHERE round(ratio, 9) >= 10 OR round(ratio, 9) <= 0.1
