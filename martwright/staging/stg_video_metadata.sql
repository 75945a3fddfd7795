-- Per video, the record with the earliest publish date; ties go to the latest load.
SELECT DISTINCT ON (video_id) video_id, title, day AS publish_date, duration_iso, tags
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(publish_date, '\d{4}-\d\d-\d\d') THEN try_cast(publish_date AS DATE) END AS day
    FROM ingest_video_catalog
)
ORDER BY day NULLS FIRST, loaded_at DESC
