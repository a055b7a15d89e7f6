SELECT school_id, year_week, w_sum, value_week FROM weekly_exposure WHERE pollutant_name = 'no2'
