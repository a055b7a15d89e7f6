WITH pooled AS (
    SELECT
        school_id, pollutant_name, date,
        sum(value_mean * valid_hours) / sum(valid_hours) AS value_agg,
        sum(valid_hours)::BIGINT AS valid_hours,
        sum(valid_hours) / (24 * count(*)) * 100 AS coverage_pct,
        count(*) AS station_count
    FROM school_distances JOIN station_daily USING (station_id)
    WHERE distance_m <= 500
    GROUP BY ALL
)
SELECT * FROM pooled WHERE coverage_pct >= 75
