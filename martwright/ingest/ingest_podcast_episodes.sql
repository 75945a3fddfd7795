-- The episodes in each show's latest usable load; of repeats, the last.
WITH latest_pages AS (
    SELECT show_id, response_id, json_extract(body, '$.items[*]') AS listed
    FROM usable_responses
    WHERE feed = 'episodes' AND show_id IN ('show_main', 'show_second')
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY show_id)
)
SELECT DISTINCT ON (show_id, id) show_id, entry ->> 'id' AS id, entry ->> 'name' AS name,
    entry ->> 'description' AS description, entry ->> 'release_date' AS release_date,
    try_cast(entry ->> 'duration_ms' AS BIGINT) AS duration_ms,
    try_cast(entry ->> 'explicit' AS BOOLEAN) AS explicit,
    entry ->> '$.external_urls.spotify' AS external_urls__spotify
FROM (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place FROM latest_pages)
WHERE id <> ''
ORDER BY response_id DESC, place DESC
