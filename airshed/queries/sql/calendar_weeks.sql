SELECT DISTINCT
    date, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
    printf('%04d-W%02d', iso_year, iso_week) AS year_week
FROM local_hours
