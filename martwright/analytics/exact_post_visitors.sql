-- The true visitor counts that approx_post_visitors estimates.
SELECT post_id, coalesce(month, 'all') AS period, count(*) AS page_views, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM unpacked_web_events WHERE event_name = 'page_view')
JOIN dim_blog_posts ON contains(page_location, '/' || slug)
WHERE month IS NOT NULL
GROUP BY post_id, ROLLUP (month)
