WITH spans AS (
    SELECT
        pollutant_name, year_week,
        quantile_cont(value_week, [0.05, 0.95]) AS middle,
        [min(value_week), max(value_week)] AS whole
    FROM weekly_exposure
    GROUP BY ALL
), placed AS (
    SELECT
        *,
        CASE
            WHEN middle[2] - middle[1] > 1e-9 THEN middle
            WHEN whole[2] - whole[1] > 1e-9 THEN whole
            ELSE [0, if(whole[2] = 0, 1, whole[2])]
        END AS ends,
        round(least(greatest((value_week - ends[1]) / (ends[2] - ends[1]), 0), 1), 9) AS x
    FROM weekly_exposure JOIN spans USING (pollutant_name, year_week)
)
SELECT
    school_id, pollutant_name, year_week, value_week, ends[1] AS scale_lo, ends[2] AS scale_hi,
    printf(
        '#%02x%02x%02x',
        floor(255 * x)::INTEGER,
        floor(128 + 127 * (1 - abs(2 * x - 1)))::INTEGER,
        floor(255 * (1 - x))::INTEGER
    ) AS fill_color,
    4 + 8 * x AS radius
FROM placed
