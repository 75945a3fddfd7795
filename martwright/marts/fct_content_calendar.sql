-- Dated videos, all posts and all episodes in one shape.
SELECT video_id AS content_id, title, publish_date AS published_at, 'youtube_video' AS content_type,
    'YouTube' AS platform, NULL::VARCHAR AS podcast
FROM dim_videos WHERE publish_date IS NOT NULL
UNION ALL SELECT post_id::VARCHAR, title, published_at::DATE, 'blog_post', 'WordPress', NULL FROM dim_blog_posts
UNION ALL SELECT episode_id, title, release_date, 'podcast_episode', 'Spotify', podcast FROM stg_episodes
