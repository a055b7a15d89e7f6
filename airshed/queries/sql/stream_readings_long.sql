SELECT station_id, pollutant_code, date, hour, epoch_s, value, row_id FROM kept_cells
