-- Every video with every year-long chunk of history, and the days that the chunk already holds.
WITH planned AS (
    SELECT video_id, chunk_number,
        DATE '2013-01-01' + 366 * (chunk_number - 1) AS chunk_start,
        least(chunk_start + 365, DATE '2026-10-30') AS chunk_end
    FROM (SELECT DISTINCT video_id, unnest(range(1, 15))::INT AS chunk_number FROM videos)
), held AS (
    SELECT video_id, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END AS day
    FROM video_daily
)
SELECT planned.*, count(DISTINCT day) AS stored_days
FROM planned LEFT JOIN held ON held.video_id = planned.video_id AND day BETWEEN chunk_start AND chunk_end
GROUP BY ALL
