WITH winners AS (
    SELECT *
    FROM delivered_cells
    WHERE origin = 'revised' AND has_key
    QUALIFY rank() OVER (
        PARTITION BY station_id, pollutant_code, date ORDER BY received_at DESC, row_id DESC
    ) = 1
)
SELECT station_id, pollutant_code, date, hour, value, origin FROM winners WHERE passes
UNION ALL
SELECT station_id, pollutant_code, date, hour, value, 'original'
FROM readings_long ANTI JOIN winners USING (station_id, pollutant_code, date)
