-- The latest load of each source, judged at 11:00 on the run day.
SELECT source, max(loaded_at)::TIMESTAMP AS last_loaded_at,
    coalesce(strftime(last_loaded_at, '%Y-%m-%d %H:%M'), 'no tables') AS last_loaded,
    (last_loaded_at >= TIMESTAMP '2026-10-31 11:00:00') IS NOT TRUE AS is_stale
FROM (
    SELECT 'video' AS source, max(loaded_at) AS loaded_at FROM video_daily
    UNION ALL SELECT 'video', max(loaded_at) FROM videos
    UNION ALL SELECT 'video', max(loaded_at) FROM playlist_items
    UNION ALL SELECT 'video', max(loaded_at) FROM api_responses
    WHERE http_status = 200 AND feed IN ('channel_report', 'uploads', 'search')
    UNION ALL SELECT 'podcast', max(loaded_at) FROM api_responses WHERE http_status = 200 AND feed = 'episodes'
    UNION ALL SELECT 'mailing', max(loaded_at) FROM members
    UNION ALL SELECT 'mailing', max(loaded_at) FROM campaigns
    UNION ALL SELECT 'mailing', max(loaded_at) FROM email_activity
    UNION ALL SELECT 'payments', max(loaded_at) FROM charges
    UNION ALL SELECT 'shop', max(loaded_at) FROM shop_orders
    UNION ALL SELECT 'forms', max(loaded_at) FROM submissions
    UNION ALL SELECT 'blog', max(loaded_at) FROM posts
    UNION ALL SELECT 'web', max(loaded_at) FROM web_events
)
GROUP BY source
