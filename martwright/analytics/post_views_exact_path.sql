-- Per post, the views whose path ends in its slug and those that contain it.
WITH viewed AS (
    SELECT page_location, string_split(rtrim(regexp_extract(page_location, '^[^?#]*'), '/'), '/') AS parts
    FROM stg_page_views
)
SELECT post_id, slug, count(*) FILTER (owns_slug AND len(parts) > 1 AND parts[-1] = slug) AS exact_views,
    count(page_location) AS loose_views
FROM (SELECT *, post_id = min(post_id) OVER (PARTITION BY slug) AS owns_slug FROM dim_blog_posts)
LEFT JOIN viewed ON contains(page_location, '/' || slug)
GROUP BY ALL
