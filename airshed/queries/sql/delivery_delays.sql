WITH arrivals AS (
    SELECT date, timezone('Europe/Madrid', received_at)::DATE AS arrived, arrived - date AS delay
    FROM delivered_cells
    WHERE origin = 'original' AND hour = 0 AND date IS NOT NULL
)
SELECT
    strftime(date, '%Y-%m') AS month,
    count(*) AS wide_rows,
    count(*) FILTER (delay <= 1) AS by_next_day,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
    count(*) FILTER (delay > 7) AS later,
    max(delay)::INTEGER AS max_delay_days,
    max(arrived) AS last_arrival
FROM arrivals
GROUP BY ALL
