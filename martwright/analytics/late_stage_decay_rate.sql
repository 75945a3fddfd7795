-- Median quarter-on-quarter ratios of the core exercises in quarters 8 to 11, and their weighted mean.
SELECT *, sum(median_ratio * n_videos) OVER () / sum(n_videos) OVER () AS decay_rate
FROM (
    SELECT later.quarter_number, count(*) AS n_videos, median(later.watch_hours / earlier.watch_hours) AS median_ratio
    FROM finished_quarters AS later
    JOIN finished_quarters AS earlier
        ON earlier.video_id = later.video_id AND earlier.quarter_number = later.quarter_number - 1
    WHERE later.is_core AND later.quarter_number BETWEEN 8 AND 11 AND earlier.watch_hours > 0
    GROUP BY ALL
)
