-- Each video's days set against the bounds of its first twenty quarters.
WITH bounds AS (
    SELECT video_id, quarter_number, publish_date + to_months(3 * quarter_number - 3) AS opens,
        publish_date + to_months(3 * quarter_number) AS closes
    FROM (SELECT *, unnest(range(1, 21))::INT AS quarter_number FROM dim_videos)
)
SELECT bounds.video_id, quarter_number, round(sum(watch_hours), 2) AS watch_hours, sum(views)::BIGINT AS views,
    round(sum(estimated_revenue::DECIMAL(38, 6)), 2)::DOUBLE AS estimated_revenue,
    sum(subscribers_gained)::BIGINT AS subscribers_gained, min(date) AS quarter_start_date,
    max(date) AS quarter_end_date, closes <= DATE '2026-11-01' AS is_complete_quarter
FROM bounds JOIN stg_video_daily AS daily ON daily.video_id = bounds.video_id AND date >= opens AND date < closes
GROUP BY ALL
