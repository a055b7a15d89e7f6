WITH sizes AS (
    SELECT source_file, count(*) AS wide_rows FROM air_readings_wide GROUP BY source_file
)
SELECT
    source_file, wide_rows,
    count(value) AS passing_cells,
    count(value) - count(DISTINCT (station_id, pollutant_code, date, hour))
        FILTER (value IS NOT NULL) AS duplicates_removed,
    count(DISTINCT station_id) AS stations,
    count(DISTINCT pollutant_code) AS codes,
    min(epoch_s) AS first_epoch_s,
    max(epoch_s) AS last_epoch_s
FROM sizes LEFT JOIN passing_cells USING (source_file)
GROUP BY ALL
