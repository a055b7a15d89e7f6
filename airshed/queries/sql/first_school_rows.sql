-- The first usable directory row of each school of the municipality.
WITH choice AS (
    SELECT CASE
        WHEN count_if(is_utm) > 10000 THEN 'utm_25831'
        WHEN avg(is_direct::INTEGER) < 0.5 THEN 'geo_swapped'
        ELSE 'geo_direct'
    END AS geo_source
    FROM directory_points
)
SELECT
    row_id,
    $trim(codi_centre) AS school_id,
    $trim(denominacio_completa) AS school_name,
    $trim(adreca) AS address,
    $trim(nom_municipi) AS municipality,
    CASE geo_source WHEN 'utm_25831' THEN d.lon WHEN 'geo_direct' THEN geo_x ELSE geo_y END AS lon,
    CASE geo_source WHEN 'utm_25831' THEN d.lat WHEN 'geo_direct' THEN geo_y ELSE geo_x END AS lat,
    geo_source
FROM directory_points
CROSS JOIN choice
LEFT JOIN degrees_of_metres AS d ON x_m = utm_x AND y_m = utm_y
WHERE lower(municipality) = 'barcelona' AND school_id <> '' AND CASE geo_source
    WHEN 'utm_25831' THEN is_utm WHEN 'geo_direct' THEN is_direct ELSE is_swapped
END
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY row_id) = 1
