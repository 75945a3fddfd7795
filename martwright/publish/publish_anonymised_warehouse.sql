-- What each of the nine published tables holds.
SELECT 'fct_revenue' AS table_name, 'anonymised' AS treatment, count(*) AS row_count,
    count(DISTINCT email) AS distinct_emails, sum(amount) AS money_total
FROM publish_revenue
UNION ALL SELECT 'dim_customers', 'anonymised', count(*), count(DISTINCT email), sum(total_stripe_spend)
FROM publish_customers
UNION ALL SELECT 'fct_assessment_takers', 'anonymised', count(*), count(DISTINCT email), NULL FROM publish_takers
UNION ALL SELECT 'dim_videos', 'copied', count(*), NULL, NULL FROM dim_videos
UNION ALL SELECT 'dim_blog_posts', 'copied', count(*), NULL, NULL FROM dim_blog_posts
UNION ALL SELECT 'dim_campaigns', 'copied', count(*), NULL, NULL FROM dim_campaigns
UNION ALL SELECT 'fct_video_quarters', 'copied', count(*), NULL, NULL FROM fct_video_quarters
UNION ALL SELECT 'fct_content_calendar', 'copied', count(*), NULL, NULL FROM fct_content_calendar
UNION ALL SELECT 'fct_blog_performance', 'copied', count(*), NULL, NULL FROM fct_blog_performance
