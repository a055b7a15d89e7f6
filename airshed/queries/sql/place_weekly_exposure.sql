WITH links AS (
    SELECT feature_id, layer_name, station_id
    FROM place_layers_import
    JOIN metres_of_degrees AS a USING (lon, lat)
    CROSS JOIN station_points AS b
    QUALIFY row_number() OVER (
        PARTITION BY feature_id ORDER BY sqrt((a.x_m - b.x_m) ^ 2 + (a.y_m - b.y_m) ^ 2), station_id
    ) = 1
)
SELECT
    feature_id, year_week, layer_name, station_id,
    sum(valid_hours)::BIGINT AS w_sum,
    sum(value_mean * valid_hours) / sum(valid_hours) AS value_week
FROM links JOIN usable_days USING (station_id) JOIN calendar_weeks USING (date)
WHERE pollutant_name = 'no2'
GROUP BY ALL
