-- Rows of the two video pulls on every day from the first load through the run day.
SELECT *, if(video_rows = 0 OR channel_rows = 0, 'failed', 'ok') AS status
FROM (
    SELECT load_day, (SELECT count(*) FROM video_daily WHERE loaded_at::DATE = load_day) AS video_rows,
        (SELECT count(*) FROM ingest_channel_daily WHERE loaded_at::DATE = load_day) AS channel_rows
    FROM (
        SELECT unnest(generate_series(min(loaded_at)::DATE, DATE '2026-11-01', INTERVAL 1 DAY))::DATE AS load_day
        FROM video_daily
    )
)
