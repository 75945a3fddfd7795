-- Rows and columns of the fifteen marts.
SELECT 'dim_videos' AS mart, count(*) AS row_count, 7 AS column_count FROM dim_videos
UNION ALL SELECT 'dim_blog_posts', count(*), 6 FROM dim_blog_posts
UNION ALL SELECT 'dim_campaigns', count(*), 7 FROM dim_campaigns
UNION ALL SELECT 'dim_customers', count(*), 20 FROM dim_customers
UNION ALL SELECT 'fct_revenue', count(*), 8 FROM fct_revenue
UNION ALL SELECT 'fct_assessment_takers', count(*), 28 FROM fct_assessment_takers
UNION ALL SELECT 'fct_assessment_conversion', count(*), 10 FROM fct_assessment_conversion
UNION ALL SELECT 'fct_video_daily', count(*), 12 FROM fct_video_daily
UNION ALL SELECT 'fct_video_calendar', count(*), 11 FROM fct_video_calendar
UNION ALL SELECT 'fct_channel_daily', count(*), 10 FROM fct_channel_daily
UNION ALL SELECT 'fct_monthly_watch_hours', count(*), 4 FROM fct_monthly_watch_hours
UNION ALL SELECT 'fct_video_quarters', count(*), 9 FROM fct_video_quarters
UNION ALL SELECT 'fct_decay_curve', count(*), 5 FROM fct_decay_curve
UNION ALL SELECT 'fct_content_calendar', count(*), 6 FROM fct_content_calendar
UNION ALL SELECT 'fct_blog_performance', count(*), 5 FROM fct_blog_performance
