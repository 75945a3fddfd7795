-- Watch hours of known videos per month and content type.
SELECT strftime(date, '%Y-%m') AS year_month, strftime(date, '%Y%m')::INT AS year_month_sort, content_type,
    sum(watch_hours) AS watch_hours
FROM stg_video_daily JOIN dim_videos USING (video_id)
GROUP BY ALL
