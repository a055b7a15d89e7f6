SELECT pollutant_name, coalesce(min_value, 0) AS low, coalesce(max_value, 1000000) AS high
FROM supported_pollutants LEFT JOIN pollutant_bounds USING (pollutant_name)
