WITH choices AS (
    SELECT school_id, pollutant_name, date, min(position) AS position
    FROM school_distances JOIN usable_days USING (station_id)
    WHERE pollutant_name IN ('no2', 'pm10', 'o3')
    GROUP BY ALL
)
SELECT
    school_id, pollutant_name, date, station_id, value_mean AS value_agg, valid_hours,
    position > 1 AS is_fallback
FROM choices
JOIN school_distances USING (school_id, position)
JOIN usable_days USING (station_id, pollutant_name, date)
