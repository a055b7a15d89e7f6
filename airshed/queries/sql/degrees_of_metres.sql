-- Every plausible metric point of the inputs in degrees. The latitude is found by iteration.
WITH points AS (
    SELECT utm_x AS x_m, utm_y AS y_m FROM directory_points WHERE is_utm
    UNION
    SELECT x, y FROM decoded_places WHERE status = 'ok' AND system = 'EPSG:25831'
), spherical AS (
    SELECT
        x_m, y_m, e, y_m / radius AS xi, (x_m - 500000) / radius AS eta,
        [
            n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840,
            4397 * n ^ 4 / 161280
        ] AS beta
    FROM points CROSS JOIN utm_zone
), corrected AS (
    SELECT
        x_m, y_m, e,
        xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS u,
        eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS v
    FROM spherical
), isometric AS (
    SELECT *, asinh(tan(asin(sin(u) / cosh(v)))) AS q FROM corrected
)
SELECT
    x_m, y_m,
    3 + degrees(atan2(sinh(v), cos(u))) AS lon,
    degrees(atan(sinh(
        list_reduce(repeat([q], 9), lambda guess, base: base + e * atanh(e * tanh(guess)))
    ))) AS lat
FROM isometric
