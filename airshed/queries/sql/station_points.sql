SELECT station_id, x_m, y_m FROM first_listings JOIN metres_of_degrees USING (lon, lat)
