SELECT
    station_id, row_number() OVER (ORDER BY schools DESC, station_id)::INTEGER AS position,
    schools, schools / sum(schools) OVER () * 100 AS share_pct
FROM school_counts
QUALIFY position <= 10
