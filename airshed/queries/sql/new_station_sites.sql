WITH RECURSIVE gaps AS (
    SELECT 1 AS round_no, school_id, x_m, y_m, distance_m
    FROM school_station_map JOIN school_points USING (school_id)
    WHERE station_id IS NOT NULL
    UNION ALL
    SELECT
        round_no + 1, school_id, x_m, y_m,
        least(
            distance_m,
            sqrt((x_m - first(x_m) OVER farthest) ^ 2 + (y_m - first(y_m) OVER farthest) ^ 2)
        )
    FROM gaps
    WHERE round_no < 10
    WINDOW farthest AS (ORDER BY distance_m DESC, school_id)
)
SELECT round_no, school_id, distance_m
FROM gaps
WHERE distance_m > 1
QUALIFY row_number() OVER (PARTITION BY round_no ORDER BY distance_m DESC, school_id) = 1
