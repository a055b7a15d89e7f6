SELECT school_id, school_name, lon, lat, year_week, w_sum, value_week
FROM weekly_exposure JOIN schools_clean USING (school_id)
WHERE pollutant_name = 'pm10' AND iso_year = 2025 AND iso_week = 1
