-- Totals and the median video per content type and category.
SELECT content_type, exercise_category, count(*) AS video_count, sum(watched) AS watch_hours,
    sum(viewed)::BIGINT AS views, sum(earned) AS estimated_revenue, median(watched) AS median_video_hours,
    1000 * sum(won) / nullif(sum(viewed), 0) AS subscribers_per_1000_views
FROM (
    SELECT video_id, content_type, exercise_category, coalesce(sum(watch_hours), 0) AS watched,
        coalesce(sum(views), 0) AS viewed, coalesce(sum(estimated_revenue), 0) AS earned,
        coalesce(sum(subscribers_gained), 0) AS won
    FROM dim_videos LEFT JOIN stg_video_daily USING (video_id)
    GROUP BY ALL
)
GROUP BY ALL
