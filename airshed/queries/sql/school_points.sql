SELECT school_id, x_m, y_m FROM schools_clean JOIN metres_of_degrees USING (lon, lat)
