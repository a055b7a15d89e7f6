WITH timed AS (
    SELECT *, timezone('Europe/Madrid', to_timestamp(epoch_s)) AS wall FROM readings_whitelisted
)
SELECT
    station_id, pollutant_code, pollutant_name,
    wall::VARCHAR || printf('+%02d:00', (epoch(wall)::BIGINT - epoch_s) // 3600) AS datetime_text,
    epoch_s, value, 1::TINYINT AS validity
FROM timed
