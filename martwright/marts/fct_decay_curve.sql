-- Exact quartiles of the core exercises' cumulative hours.
SELECT quarter_number, count(*) AS n_videos, quantile_cont(hours_so_far, 0.25) AS p25_cumulative_wh,
    median(hours_so_far) AS p50_cumulative_wh, quantile_cont(hours_so_far, 0.75) AS p75_cumulative_wh
FROM finished_quarters
WHERE is_core
GROUP BY quarter_number
HAVING n_videos >= 10
