SELECT
    floor(round(x_m, 3) / 500)::BIGINT AS cell_x, floor(round(y_m, 3) / 500)::BIGINT AS cell_y,
    pollutant_name, year_week,
    count(*) AS schools, avg(value_week) AS mean_value, max(value_week) AS max_value
FROM weekly_exposure JOIN school_points USING (school_id)
GROUP BY ALL
