-- Every page view tried against every post.
SELECT date, post_id, slug, source || ' / ' || medium AS source_medium, count(*) AS sessions
FROM stg_page_views JOIN dim_blog_posts ON contains(page_location, '/' || slug)
GROUP BY ALL
