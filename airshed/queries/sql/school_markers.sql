-- The school layer without its popups, whose wording is not fixed.
SELECT school_id, lon, lat, year_week, value_week, fill_color, radius
FROM map_features_all_weeks JOIN schools_clean USING (school_id)
WHERE pollutant_name = 'no2'
QUALIFY year_week = max(year_week) OVER ()
