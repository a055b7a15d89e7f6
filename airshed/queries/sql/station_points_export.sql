SELECT
    row_id, station_id,
    '0101000000' || array_to_string(
        list_reverse(regexp_extract_all(hex(lat::BIT::BLOB) || hex(lon::BIT::BLOB), '..')), ''
    ) AS wkb_hex,
    lon, lat, 'EPSG:4326' AS crs
FROM stations_clean
