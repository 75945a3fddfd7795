-- Daily facts of videos that the catalogue lacks.
SELECT video_id, date, views, watch_hours, video_id IN (SELECT video_id FROM playlist_items) AS in_playlist,
    'warn' AS severity
FROM stg_video_daily ANTI JOIN videos USING (video_id)
