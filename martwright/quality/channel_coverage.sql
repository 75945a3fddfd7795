-- Monthly watch hours of the channel and of its videos.
SELECT strftime(date, '%Y-%m') AS year_month, coalesce(sum(watch_hours), 0) AS channel_hours,
    coalesce(sum(summed), 0) AS video_hours, video_hours / nullif(channel_hours, 0) AS coverage
FROM fct_channel_daily
FULL JOIN (SELECT date, sum(watch_hours) AS summed FROM stg_video_daily GROUP BY date) USING (date)
GROUP BY year_month
