-- The instant of each wall-clock hour: summer time is two hours ahead of UTC, winter time one.
WITH hours AS (
    SELECT DISTINCT date, hour, date + to_hours(hour) AS wall FROM delivered_cells WHERE passes
)
SELECT
    date, hour,
    epoch(wall)::BIGINT
        - if(timezone('Europe/Madrid', to_timestamp(epoch(wall) - 7200)) = wall, 7200, 3600)
        AS epoch_s
FROM hours
