-- Every geographic point of the inputs in UTM zone 31 north.
WITH points AS (
    SELECT lon, lat FROM stations_clean
    UNION SELECT lon, lat FROM schools_clean
    UNION SELECT lon, lat FROM place_layers_import WHERE status = 'ok'
    UNION SELECT geo_x, geo_y FROM directory_points WHERE is_direct
    UNION SELECT geo_y, geo_x FROM directory_points WHERE is_swapped
), spherical AS (
    SELECT
        lon, lat, radius,
        sinh(asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS tau,
        atan2(tau, cos(radians(lon - 3))) AS xi,
        asinh(sin(radians(lon - 3)) / sqrt(tau ^ 2 + cos(radians(lon - 3)) ^ 2)) AS eta,
        [
            n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140,
            49561 * n ^ 4 / 161280
        ] AS alpha
    FROM points CROSS JOIN utm_zone
)
SELECT
    lon, lat,
    500000 + radius * (
        eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])
    ) AS x_m,
    radius * (
        xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])
    ) AS y_m
FROM spherical
