-- Videos with the type and category that their playlists give them.
SELECT * EXCLUDE (titles),
    if(list_contains(titles, 'Guided Exercises'), 'exercise', 'other') AS content_type,
    list_min([listed FOR listed IN titles IF listed <> 'Guided Exercises']) AS exercise_category
FROM stg_video_metadata
LEFT JOIN (
    SELECT video_id, list(playlist_title) AS titles FROM playlist_items
    WHERE video_id <> 'Explainer01' GROUP BY video_id
) USING (video_id)
