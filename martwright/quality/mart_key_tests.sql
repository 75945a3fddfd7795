-- Nulls in the required columns of the marts, and repeated values in their keys.
WITH required AS (
    SELECT 'dim_videos' AS mart, count(*) - count(COLUMNS(['video_id', 'title', 'publish_date', 'content_type']))
    FROM dim_videos
    UNION ALL BY NAME SELECT 'dim_blog_posts' AS mart, count(*) - count(COLUMNS(['post_id', 'slug', 'title']))
    FROM dim_blog_posts
    UNION ALL BY NAME SELECT 'dim_campaigns' AS mart, count(*) - count(COLUMNS(['campaign_id'])) FROM dim_campaigns
    UNION ALL BY NAME SELECT 'dim_customers' AS mart, count(*) - count(COLUMNS(['email'])) FROM dim_customers
    UNION ALL BY NAME SELECT 'fct_assessment_takers' AS mart,
        count(*) - count(COLUMNS(['submission_id', 'email', 'submitted_at']))
    FROM fct_assessment_takers
    UNION ALL BY NAME SELECT 'fct_assessment_conversion' AS mart, count(*)
        - count(COLUMNS(['submission_id', 'email', 'submitted_at', 'superseded', 'conversion_type', 'converted']))
    FROM fct_assessment_conversion
    UNION ALL BY NAME SELECT 'fct_revenue' AS mart,
        count(*) - count(COLUMNS(['transaction_id', 'amount', 'created_at']))
    FROM fct_revenue
    UNION ALL BY NAME SELECT 'fct_video_quarters' AS mart, count(*) - count(COLUMNS(['video_id', 'quarter_number']))
    FROM fct_video_quarters
    UNION ALL BY NAME SELECT 'fct_channel_daily' AS mart, count(*) - count(COLUMNS(['date'])) FROM fct_channel_daily
    UNION ALL BY NAME SELECT 'fct_video_daily' AS mart, count(*) - count(COLUMNS(['date', 'video_id']))
    FROM fct_video_daily
    UNION ALL BY NAME SELECT 'fct_monthly_watch_hours' AS mart,
        count(*) - count(COLUMNS(['year_month', 'year_month_sort', 'content_type']))
    FROM fct_monthly_watch_hours
    UNION ALL BY NAME SELECT 'fct_decay_curve' AS mart, count(*) - count(COLUMNS(['quarter_number', 'n_videos']))
    FROM fct_decay_curve
    UNION ALL BY NAME SELECT 'fct_content_calendar' AS mart,
        count(*) - count(COLUMNS(['content_id', 'published_at', 'content_type', 'platform']))
    FROM fct_content_calendar
    UNION ALL BY NAME SELECT 'fct_blog_performance' AS mart, count(*) - count(COLUMNS(['date']))
    FROM fct_blog_performance
), keyed AS (
    SELECT 'dim_videos' AS mart, 'video_id' AS column_name, map_values(histogram(video_id)) AS counts FROM dim_videos
    UNION ALL SELECT 'dim_blog_posts', 'post_id', map_values(histogram(post_id)) FROM dim_blog_posts
    UNION ALL SELECT 'dim_campaigns', 'campaign_id', map_values(histogram(campaign_id)) FROM dim_campaigns
    UNION ALL SELECT 'dim_customers', 'email', map_values(histogram(email)) FROM dim_customers
    UNION ALL SELECT 'fct_assessment_takers', 'submission_id', map_values(histogram(submission_id))
    FROM fct_assessment_takers
    UNION ALL SELECT 'fct_assessment_conversion', 'submission_id', map_values(histogram(submission_id))
    FROM fct_assessment_conversion
    UNION ALL SELECT 'fct_revenue', 'transaction_id', map_values(histogram(transaction_id)) FROM fct_revenue
    UNION ALL SELECT 'fct_channel_daily', 'date', map_values(histogram(date)) FROM fct_channel_daily
    UNION ALL SELECT 'fct_decay_curve', 'quarter_number', map_values(histogram(quarter_number)) FROM fct_decay_curve
    UNION ALL SELECT 'fct_content_calendar', 'content_id', map_values(histogram(content_id)) FROM fct_content_calendar
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT mart, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT required ON COLUMNS(* EXCLUDE (mart)) INTO NAME column_name VALUE failures)
    UNION ALL SELECT mart, column_name, 'unique', coalesce(len([n FOR n IN counts IF n > 1]), 0) FROM keyed
)
