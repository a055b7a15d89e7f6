SELECT
    coalesce($trim(curs), '') AS school_year,
    count(*) AS input_rows,
    count(*) FILTER (is_utm) AS utm_rows,
    count(*) FILTER (is_direct) AS direct_rows,
    count(*) FILTER (is_swapped) AS swapped_rows,
    direct_rows / input_rows AS direct_share,
    CASE
        WHEN utm_rows > 10000 THEN 'utm_25831'
        WHEN direct_share < 0.5 THEN 'geo_swapped'
        ELSE 'geo_direct'
    END AS geo_source
FROM directory_points
GROUP BY school_year
