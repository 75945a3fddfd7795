-- The latest load's row for each video and date text.
SELECT DISTINCT ON (video_id, date) * REPLACE (loaded_at::TIMESTAMP AS loaded_at)
FROM video_daily
ORDER BY loaded_at DESC
