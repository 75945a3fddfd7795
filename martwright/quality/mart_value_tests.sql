-- Labels outside their lists, and facts whose dimension row is missing.
WITH labelled AS (
    SELECT 'dim_videos' AS mart, 'content_type' AS column_name, list(DISTINCT content_type) AS seen,
        ['exercise', 'other'] AS accepted
    FROM dim_videos
    UNION ALL SELECT 'fct_video_daily', 'content_type', list(DISTINCT content_type), ['exercise', 'other']
    FROM fct_video_daily
    UNION ALL SELECT 'fct_monthly_watch_hours', 'content_type', list(DISTINCT content_type), ['exercise', 'other']
    FROM fct_monthly_watch_hours
    UNION ALL SELECT 'fct_assessment_takers', 'submission_source', list(DISTINCT submission_source),
        ['standard', 'manual_opt']
    FROM fct_assessment_takers
    UNION ALL SELECT 'fct_assessment_conversion', 'conversion_type', list(DISTINCT conversion_type),
        ['immediate', 'delayed', 'superseded', 'non_converter']
    FROM fct_assessment_conversion
    UNION ALL SELECT 'fct_revenue', 'platform', list(DISTINCT platform), ['woocommerce', 'learnworlds', 'youtube']
    FROM fct_revenue
    UNION ALL SELECT 'fct_content_calendar', 'content_type', list(DISTINCT content_type),
        ['youtube_video', 'blog_post', 'podcast_episode']
    FROM fct_content_calendar
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN column_name = 'video_id' THEN 'warn' ELSE 'fail' END AS status
FROM (
    SELECT mart, column_name, 'accepted_values' AS test,
        coalesce(len([value FOR value IN seen IF NOT list_contains(accepted, value)]), 0) AS failures
    FROM labelled
    UNION ALL SELECT 'fct_video_quarters', 'video_id', 'relationships', count(video_id)
    FROM fct_video_quarters ANTI JOIN dim_videos USING (video_id)
    UNION ALL SELECT 'fct_video_daily', 'video_id', 'relationships', count(video_id)
    FROM fct_video_daily ANTI JOIN dim_videos USING (video_id)
    UNION ALL SELECT 'fct_blog_performance', 'post_id', 'relationships', count(post_id)
    FROM fct_blog_performance ANTI JOIN dim_blog_posts USING (post_id)
)
