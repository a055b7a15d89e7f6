WITH RECURSIVE positions AS (
    SELECT 0 AS step, station_id, x_m, y_m, 0::BIGINT AS schools FROM station_points
    UNION ALL (
        WITH tied AS (
            SELECT s.*, station_id, sqrt((s.x_m - p.x_m) ^ 2 + (s.y_m - p.y_m) ^ 2) AS distance_m
            FROM school_points AS s CROSS JOIN positions AS p
            QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY school_id) + 0.00001
        ), assigned AS (
            SELECT school_id, x_m, y_m, min(station_id) AS station_id FROM tied GROUP BY ALL
        )
        SELECT
            step + 1, station_id, coalesce(avg(a.x_m), p.x_m), coalesce(avg(a.y_m), p.y_m),
            count(school_id)
        FROM positions AS p LEFT JOIN assigned AS a USING (station_id)
        WHERE step < 5
        GROUP BY step, station_id, p.x_m, p.y_m
    )
)
SELECT station_id, x_m, y_m, schools FROM positions WHERE step = 5
