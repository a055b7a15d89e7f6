WITH instruments AS (
    SELECT station_id, pollutant_name, min(date) AS first_date, max(date) AS last_date
    FROM usable_days
    GROUP BY ALL
), donors AS (
    SELECT a.*, other_id AS donor_id
    FROM instruments AS a
    JOIN station_distances USING (station_id)
    JOIN instruments AS b ON b.station_id = other_id AND b.pollutant_name = a.pollutant_name
    QUALIFY row_number() OVER (
        PARTITION BY a.station_id, a.pollutant_name ORDER BY distance_m, other_id
    ) = 1
), days AS (
    SELECT p.*, d.date, d.value_mean AS x, own.value_mean AS y
    FROM donors AS p
    JOIN usable_days AS d ON d.station_id = donor_id AND d.pollutant_name = p.pollutant_name
    LEFT JOIN usable_days AS own
        ON own.station_id = p.station_id AND own.pollutant_name = p.pollutant_name
        AND own.date = d.date
), fits AS (
    SELECT
        station_id, pollutant_name, count(*) AS fit_days,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM days
    WHERE y IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10 AND max(x) - min(x) > 0.000001
)
SELECT
    station_id, pollutant_name, date, donor_id, fit_days,
    greatest(intercept + slope * x, 0) AS filled_value
FROM days JOIN fits USING (station_id, pollutant_name)
WHERE y IS NULL AND date BETWEEN first_date AND last_date
