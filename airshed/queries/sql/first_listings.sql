SELECT * FROM stations_clean QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY row_id) = 1
