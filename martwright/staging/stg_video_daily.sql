-- The latest load's figures per video and valid day; missing figures are zero.
SELECT DISTINCT ON (video_id, day) video_id, day AS date, ifnull(views, 0) AS views,
    ifnull(estimated_minutes_watched / 60, 0) AS watch_hours,
    if(isfinite(estimated_revenue), estimated_revenue, 0) AS estimated_revenue,
    ifnull(COLUMNS('^(subscribers_gained|likes|comments|shares)$'), 0) AS '\1',
    if(isfinite(average_view_duration), average_view_duration, 0) AS average_view_duration_seconds,
    if(isfinite(average_view_percentage), average_view_percentage, 0) AS average_view_percentage
FROM (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END AS day
    FROM video_daily
)
WHERE day IS NOT NULL
ORDER BY loaded_at DESC
