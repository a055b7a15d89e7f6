-- The first passing cell of each hour.
SELECT *
FROM passing_cells
QUALIFY row_number() OVER (PARTITION BY station_id, pollutant_code, date, hour ORDER BY row_id) = 1
