-- GRS80's third flattening and eccentricity, and the metres per radian on the central meridian.
SELECT
    1 / 298.257222101::DOUBLE AS f,
    f / (2 - f) AS n,
    sqrt(f * (2 - f)) AS e,
    0.9996 * 6378137::DOUBLE / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius
