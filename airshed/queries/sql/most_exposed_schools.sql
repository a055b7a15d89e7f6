SELECT
    pollutant_name, year_week,
    row_number() OVER (
        PARTITION BY pollutant_name, year_week ORDER BY round(value_week, 9) DESC, school_id
    )::INTEGER AS position,
    school_id, school_name, value_week,
    count(*) OVER (PARTITION BY pollutant_name, year_week, round(value_week, 9)) AS tied_schools
FROM weekly_exposure JOIN schools_clean USING (school_id)
QUALIFY position <= 10
