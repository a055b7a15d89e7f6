WITH RECURSIVE weeks AS (
    SELECT station_id, year_week, sum(value_mean * valid_hours) / sum(valid_hours) AS value
    FROM usable_days JOIN calendar_weeks USING (date)
    WHERE pollutant_name = 'no2'
    GROUP BY ALL
), surface AS (
    SELECT
        0 AS step, year_week,
        floor(x_m / 500)::BIGINT AS cell_x, floor(y_m / 500)::BIGINT AS cell_y,
        avg(value) AS value, 0 AS first_round
    FROM weeks JOIN station_points USING (station_id)
    GROUP BY ALL
    UNION ALL (
        WITH around AS (
            SELECT step, year_week, cell_x + dx AS cell_x, cell_y + dy AS cell_y, avg(value) AS mean
            FROM surface, range(-1, 2) AS a (dx), range(-1, 2) AS b (dy)
            WHERE dx <> 0 OR dy <> 0
            GROUP BY ALL
        )
        SELECT
            step + 1, year_week, cell_x, cell_y, if(first_round = 0, value, mean),
            coalesce(first_round, step + 1)
        FROM surface FULL JOIN around USING (step, year_week, cell_x, cell_y)
        WHERE step < 6
    )
)
SELECT year_week, cell_x, cell_y, value, first_round FROM surface WHERE step = 6
