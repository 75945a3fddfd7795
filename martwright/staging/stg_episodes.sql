-- Episodes under their podcast's tag, with typed dates and minutes.
SELECT if(show_id = 'show_main', 'main', 'second') AS podcast, id AS episode_id, name AS title, description,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') THEN try_cast(release_date AS DATE) END
        AS release_date,
    duration_ms / 60000 AS duration_minutes, external_urls__spotify AS spotify_url
FROM ingest_podcast_episodes
