-- Video metadata per load, shaped for the warehouse, with the number of playlists.
SELECT DISTINCT video_id, loaded_at::TIMESTAMP AS loaded_at, title, left(published_at, 10) AS publish_date,
    channel_title, nullif(left(description, 500), '') AS description, duration_iso,
    coalesce(list_aggregate(tags, 'string_agg', ','), '') AS tags,
    (SELECT count(DISTINCT playlist_id) FROM playlist_items WHERE video_id = videos.video_id) AS playlist_count
FROM videos
