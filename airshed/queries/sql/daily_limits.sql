-- Health guideline values for the daily mean.
SELECT *
FROM (VALUES ('no2', 25), ('pm10', 45), ('pm25', 15), ('so2', 40)) AS t (pollutant_name, guideline)
