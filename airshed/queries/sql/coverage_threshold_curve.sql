WITH days AS (
    SELECT pollutant_name, valid_hours, value_mean, schools, unnest(range(1, 25)) AS least_hours
    FROM station_daily
    JOIN school_counts USING (station_id)
    JOIN plausible_ranges USING (pollutant_name)
    WHERE value_mean BETWEEN low AND high
)
SELECT
    pollutant_name, least_hours::INTEGER AS min_hours,
    sum(if(valid_hours >= least_hours, schools, 0))::BIGINT AS school_days,
    school_days / sum(schools) * 100 AS kept_pct,
    sum(schools * value_mean) FILTER (valid_hours >= least_hours) / school_days AS value_mean
FROM days
GROUP BY pollutant_name, least_hours
