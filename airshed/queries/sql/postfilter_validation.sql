WITH checks (check_name, violations) AS (
    SELECT 'o3_only_code_9', count(DISTINCT pollutant_code)
    FROM readings_whitelisted WHERE pollutant_name = 'o3' AND pollutant_code <> '9'
    UNION ALL
    SELECT 'names_whitelisted', count(*)
    FROM readings_whitelisted ANTI JOIN supported_pollutants USING (pollutant_name)
    UNION ALL
    SELECT 'key_pollutants_present', 3 - count(DISTINCT pollutant_name)
    FROM readings_whitelisted WHERE pollutant_name IN ('no2', 'pm10', 'o3')
    UNION ALL
    SELECT 'readings_unique', count(*) - count(DISTINCT (station_id, pollutant_code, date, hour))
    FROM readings_whitelisted
    UNION ALL
    SELECT 'readings_have_station', count(*)
    FROM readings_whitelisted
    ANTI JOIN readings_with_coords USING (station_id, pollutant_code, date, hour)
    UNION ALL
    SELECT 'enough_schools', (count(*) <= 300)::BIGINT FROM schools_clean
    UNION ALL
    SELECT 'schools_mapped', count(*) FROM school_station_map WHERE station_id IS NULL
    UNION ALL
    SELECT 'exposure_constraints', count(*)
    FROM clean_exposure WHERE coverage_pct < 75 OR value_agg < 0 OR station_count <> 1
    UNION ALL
    SELECT 'map_not_empty', (count(*) = 0)::BIGINT FROM school_markers
    UNION ALL
    SELECT 'map_extent', count(*)
    FROM school_markers WHERE NOT (lon BETWEEN -1 AND 3.5 AND lat BETWEEN 40 AND 42.5)
), verdicts AS (
    FROM checks UNION ALL SELECT 'overall', count(*) FROM checks WHERE violations > 0
)
SELECT *, violations = 0 AS passed FROM verdicts
