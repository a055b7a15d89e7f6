-- Every hourly cell of the original and of the revised wide rows, parsed.
WITH wide AS (
    SELECT 'original' AS origin, * FROM air_readings_wide
    UNION ALL BY NAME
    SELECT 'revised' AS origin, * FROM air_readings_revised
), cells AS (
    SELECT
        origin, row_id, source_file, received_at,
        nullif($trim(estacio), '') AS station_id,
        nullif(regexp_replace($trim(codi_contaminant), '\.0$', ''), '') AS pollutant_code,
        if(any_num BETWEEN 1 AND 9999, TRY(make_date(any_num, mes, dia)), NULL) AS date,
        unnest(range(24))::INTEGER AS hour,
        unnest([
            h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12,
            h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24
        ]) AS value_raw,
        unnest([
            v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12,
            v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24
        ]) AS flag_raw
    FROM wide
), parsed AS (
    SELECT
        *,
        $number(value_raw) AS value,
        coalesce(
            lower($trim(flag_raw)) IN ('v', 'true', 'ok', 'valid') OR trunc($number(flag_raw)) = 1,
            false
        ) AS is_valid
    FROM cells
)
SELECT
    *,
    station_id IS NOT NULL AND pollutant_code IS NOT NULL AND date IS NOT NULL AS has_key,
    coalesce(has_key AND is_valid AND value >= 0, false) AS passes
FROM parsed
