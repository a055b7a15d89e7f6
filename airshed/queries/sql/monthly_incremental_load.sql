-- However the files are loaded, the outcome is that of one run over all of them.
SELECT * FROM station_daily
