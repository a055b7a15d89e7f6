SELECT
    station_id, pollutant_code, date, hour, epoch_s, value,
    max(epoch_s) OVER () - epoch_s > 86400 AS silent
FROM readings_long
QUALIFY row_number() OVER (
    PARTITION BY station_id, pollutant_code ORDER BY date DESC, hour DESC
) = 1
