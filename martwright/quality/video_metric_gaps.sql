-- Every missing day of every video, gathered into unbroken runs.
WITH present AS (
    SELECT video_id, date FROM stg_video_daily WHERE date <= DATE '2026-10-30'
), missing AS (
    SELECT video_id, date, date - (row_number() OVER (PARTITION BY video_id ORDER BY date))::INT AS run
    FROM (
        SELECT video_id, unnest(generate_series(min(date), DATE '2026-10-30', INTERVAL 1 DAY))::DATE AS date
        FROM present GROUP BY video_id
    )
    ANTI JOIN present USING (video_id, date)
)
SELECT video_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days,
    gap_end = DATE '2026-10-30' AS is_open
FROM missing
GROUP BY video_id, run
HAVING missing_days >= 7
