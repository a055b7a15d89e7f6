SELECT
    school_id, pollutant_name,
    count(*) AS days,
    count(*) FILTER (round(value_agg, 9) > guideline) AS days_over,
    days_over / count(*) * 100 AS over_pct,
    max(value_agg) AS worst_value,
    first(date ORDER BY round(value_agg, 9) DESC, date) AS worst_date
FROM clean_exposure JOIN daily_limits USING (pollutant_name)
GROUP BY school_id, pollutant_name
