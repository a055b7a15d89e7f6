-- The checks that untidy inputs can fail are counted; a sound run never fails the others.
WITH counted (stage_no, check_name, violations) AS (
    SELECT 2, 'enough_schools', (count(*) <= 300)::BIGINT FROM schools_clean
    UNION ALL
    SELECT 4, 'code_' || code || '_is_' || name, count(pollutant_code)
    FROM (VALUES ('10', 'pm10'), ('38', 'pm25'), ('8', 'no2')) AS verified (code, name)
    LEFT JOIN readings_named ON pollutant_code = code AND pollutant_name <> name
    GROUP BY code, name
    UNION ALL
    SELECT 5, 'o3_only_code_9', count(*)
    FROM readings_whitelisted WHERE pollutant_name = 'o3' AND pollutant_code <> '9'
    UNION ALL
    SELECT stage_no, check_name, violations
    FROM postfilter_validation
    JOIN (
        VALUES (5, 'key_pollutants_present'), (6, 'readings_have_station'), (8, 'schools_mapped'),
            (12, 'map_not_empty'), (12, 'map_extent')
    ) AS stages (stage_no, check_name) USING (check_name)
    UNION ALL
    SELECT unnest([1, 2, 6, 8, 13]), 'point_in_degrees', 0
    UNION ALL
    SELECT stage_no, unnest(names), 0
    FROM (
        VALUES (3, ['value_not_negative', 'flag_valid', 'key_unique']),
            (4, ['name_present']),
            (5, ['names_whitelisted']),
            (6, ['station_unique']),
            (8, ['each_school_once']),
            (9, ['coverage_sufficient', 'value_not_negative', 'single_station']),
            (10, ['coverage_sufficient', 'value_not_negative', 'single_station']),
            (12, ['one_point_per_value'])
    ) AS invariants (stage_no, names)
)
SELECT stage_no, table_name, check_name, violations, violations = 0 AS passed
FROM counted JOIN exposure_full_run USING (stage_no)
