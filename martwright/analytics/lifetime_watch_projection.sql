-- Observed hours plus the geometric series of the quarters still to come.
SELECT video_id, max(quarter_number) AS last_quarter, sum(watch_hours) AS observed_hours,
    arg_max(watch_hours, quarter_number) * 0.879 * (1 - pow(0.879, 20 - last_quarter)) / (1 - 0.879)
        AS projected_hours,
    observed_hours + projected_hours AS lifetime_hours
FROM finished_quarters
GROUP BY video_id
