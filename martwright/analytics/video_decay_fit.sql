-- A least-squares line through the logarithm of each video's quarterly hours.
SELECT video_id, n_quarters, exp(slope) AS decay_rate, next_quarter,
    exp(intercept + slope * next_quarter) AS next_quarter_hours
FROM (
    SELECT video_id, count(*) AS n_quarters, max(quarter_number) + 1 AS next_quarter,
        regr_slope(ln(watch_hours), quarter_number) AS slope,
        regr_intercept(ln(watch_hours), quarter_number) AS intercept
    FROM finished_quarters
    WHERE quarter_number >= 2 AND watch_hours > 0
    GROUP BY video_id
)
WHERE n_quarters >= 4
