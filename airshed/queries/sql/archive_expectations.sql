WITH tidy AS (
    SELECT
        $trim(school_id) AS school, lower($trim(pollutant_name)) AS pollutant,
        $trim(date_text) AS day, if(isnan(value_agg), NULL, value_agg) AS value,
        if(isnan(coverage_pct), NULL, coverage_pct) AS coverage, station_count
    FROM exposure_archive
), sound AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (school <> '') AS school_id_present,
        count(pollutant_name) AS name_whitelisted,
        count(*) FILTER (length(day) = 10 AND TRY_CAST(day AS DATE)::VARCHAR = day) AS date_parses,
        count(value) AS value_present,
        count(*) FILTER (value >= 0 OR value IS NULL) AS value_not_negative,
        count(*) FILTER (coverage >= 75) AS coverage_at_least_75,
        count(*) FILTER (station_count = 1) AS single_station,
        count(DISTINCT (school, pollutant, day)) AS key_unique
    FROM tidy LEFT JOIN supported_pollutants ON pollutant = pollutant_name
)
SELECT check_name, rows_checked, rows_checked - kept AS violations, violations = 0 AS passed
FROM (UNPIVOT sound ON COLUMNS(* EXCLUDE rows_checked) INTO NAME check_name VALUE kept)
