-- The school directory with numeric coordinates, and in which readings they are plausible.
WITH numbers AS (
    SELECT * REPLACE (
        $coordinate(utm_x) AS utm_x, $coordinate(utm_y) AS utm_y,
        $coordinate(geo_x) AS geo_x, $coordinate(geo_y) AS geo_y
    )
    FROM school_directory
)
SELECT
    *,
    (utm_x BETWEEN 200000 AND 800000 AND utm_y BETWEEN 4400000 AND 4800000) IS TRUE AS is_utm,
    (geo_x BETWEEN -10 AND 10 AND geo_y BETWEEN 39 AND 45) IS TRUE AS is_direct,
    (geo_y BETWEEN -10 AND 10 AND geo_x BETWEEN 39 AND 45) IS TRUE AS is_swapped
FROM numbers
