SELECT
    school_id, pollutant_name,
    count(DISTINCT date) AS days_with_data, count(*) FILTER (coverage_pct >= 75) AS days_covered,
    min(date) AS first_date, max(date) AS last_date
FROM school_station_map JOIN station_daily USING (station_id)
GROUP BY ALL
