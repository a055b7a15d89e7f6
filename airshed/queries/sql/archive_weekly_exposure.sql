WITH days AS (
    SELECT
        $trim(school_id) AS school_id, pollutant_name, $trim(date_text) AS day,
        TRY_CAST(day AS DATE) AS date, value_agg, greatest(valid_hours, 0) AS weight, station_count
    FROM archive_qc_rewrite
    WHERE qc_flag = 'ok' AND value_agg IS NOT NULL AND valid_hours IS NOT NULL
)
SELECT
    school_id, pollutant_name, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
    printf('%04d-W%02d', isoyear(date), week(date)) AS year_week,
    sum(weight)::BIGINT AS w_sum,
    sum(weight * value_agg) / nullif(sum(weight), 0) AS value_week,
    max(station_count) AS station_count
FROM days
WHERE school_id <> '' AND pollutant_name <> '' AND length(day) = 10 AND date::VARCHAR = day
GROUP BY ALL
