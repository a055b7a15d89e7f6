SELECT unnest([
    'pm10', 'pm25', 'pm1', 'no', 'no2', 'o3', 'so2', 'co', 'benzene', 'toluene', 'xylene'
]) AS pollutant_name
