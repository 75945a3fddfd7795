-- Daily metrics with their video's labels.
SELECT date, video_id, title, content_type, exercise_category, watch_hours, views, estimated_revenue,
    subscribers_gained, likes, comments, shares
FROM stg_video_daily LEFT JOIN dim_videos USING (video_id)
