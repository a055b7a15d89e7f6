SELECT school_id, position, station_id, distance_m FROM school_distances WHERE position <= 3
