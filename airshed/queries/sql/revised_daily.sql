WITH named AS (
    SELECT r.*, lower(coalesce(pollutant_name, pollutant_code)) AS pollutant_name
    FROM readings_revision_upsert AS r LEFT JOIN pollutant_codes USING (pollutant_code)
)
SELECT
    station_id, pollutant_name, date,
    count(*) AS valid_hours, avg(value) AS value_mean, count(*) / 24 * 100 AS coverage_pct
FROM named JOIN supported_pollutants USING (pollutant_name)
GROUP BY ALL
