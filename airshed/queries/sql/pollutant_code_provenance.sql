WITH volumes AS (
    SELECT
        pollutant_code, lower(pollutant_name) AS pollutant_name,
        count(*) AS readings, count(DISTINCT station_id) AS stations
    FROM readings_named
    GROUP BY ALL
)
SELECT
    *,
    pollutant_code IN (SELECT pollutant_code FROM pollutant_codes) AS in_code_book,
    pollutant_name IN (FROM supported_pollutants) AS whitelisted,
    pollutant_name = 'o3' AND pollutant_code <> '9' AS unexpected_o3
FROM volumes
