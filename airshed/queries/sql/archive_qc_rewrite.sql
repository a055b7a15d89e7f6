WITH named AS (
    SELECT
        school_id, lower($trim(pollutant_name)) AS pollutant_name, date_text,
        if(isnan(value_agg), NULL, value_agg) AS value_agg, valid_hours, station_count
    FROM exposure_archive
)
SELECT
    named.*,
    CASE
        WHEN value_agg < 0 THEN 'negative'
        WHEN value_agg < coalesce(min_value, 0) THEN 'below_min'
        WHEN value_agg > coalesce(max_value, 1000000) THEN 'above_max'
        ELSE 'ok'
    END AS qc_flag
FROM named LEFT JOIN pollutant_bounds USING (pollutant_name)
