-- Every video id that the uploads list or search gave, numbered in ascending order.
SELECT video_id, bool_or(feed = 'uploads') AS in_uploads, bool_or(feed = 'search') AS in_search,
    in_search AND NOT in_uploads AS is_orphan, row_number() OVER (ORDER BY video_id) AS fetch_order
FROM (
    SELECT feed, unnest(json_extract_string(body, '$.items[*].contentDetails.videoId')) AS video_id
    FROM usable_responses WHERE feed = 'uploads'
    UNION ALL
    SELECT feed, unnest(json_extract_string(body, '$.items[*].id.videoId'))
    FROM usable_responses WHERE feed = 'search'
)
WHERE video_id <> ''
GROUP BY video_id
