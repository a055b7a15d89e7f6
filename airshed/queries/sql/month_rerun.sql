SELECT *, 1 AS run_no FROM station_daily WHERE strftime(date, '%Y-%m') <> '2025-01'
UNION ALL
SELECT *, 2 FROM revised_daily WHERE strftime(date, '%Y-%m') = '2025-01'
