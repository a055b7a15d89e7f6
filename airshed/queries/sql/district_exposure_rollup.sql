WITH days AS (
    SELECT
        school_id, pollutant_name, date, value_agg, valid_hours, nom_districte, nom_barri,
        unnest(['neighbourhood', 'district', 'all']) AS level
    FROM clean_exposure
    JOIN school_station_map USING (school_id)
    JOIN first_listings USING (station_id)
)
SELECT
    level,
    if(level = 'all', '', coalesce($trim(nom_districte), '')) AS district,
    if(level = 'neighbourhood', coalesce($trim(nom_barri), ''), '') AS neighbourhood,
    pollutant_name, strftime(date, '%Y-%m') AS month,
    count(DISTINCT school_id) AS schools, count(*) AS school_days,
    sum(value_agg * valid_hours) / sum(valid_hours) AS value_mean
FROM days
GROUP BY ALL
