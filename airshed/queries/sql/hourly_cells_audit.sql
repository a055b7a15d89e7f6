SELECT
    row_id, hour, value_raw, flag_raw, c.value, is_valid::TINYINT AS validity,
    CASE
        WHEN c.station_id IS NULL OR c.pollutant_code IS NULL THEN 'no_key'
        WHEN c.date IS NULL THEN 'bad_date'
        WHEN coalesce($trim(value_raw), '') = '' THEN 'no_value'
        WHEN c.value IS NULL THEN 'not_number'
        WHEN NOT is_valid THEN 'not_valid'
        WHEN c.value < 0 THEN 'negative'
        WHEN k.value IS NULL THEN 'duplicate'
        ELSE 'kept'
    END AS fate
FROM delivered_cells AS c LEFT JOIN kept_cells AS k USING (row_id, hour)
WHERE origin = 'original'
