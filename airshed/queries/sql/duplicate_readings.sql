SELECT
    station_id, pollutant_code, date, hour,
    count(*) - 1 AS surplus, count(DISTINCT value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value,
    min(row_id) AS kept_row_id, arg_min(value, row_id) AS kept_value
FROM passing_cells
GROUP BY ALL
HAVING count(*) > 1
