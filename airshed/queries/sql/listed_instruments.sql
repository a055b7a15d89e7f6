SELECT DISTINCT station_id, regexp_replace($trim(codi_contaminant), '\.0$', '') AS pollutant_code
FROM stations_clean
WHERE pollutant_code <> ''
