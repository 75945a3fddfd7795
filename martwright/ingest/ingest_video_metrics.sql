-- The metrics table after the run day's pull of the lookback window was merged into it.
WITH earlier AS (
    SELECT DISTINCT ON (video_id, date) * FROM video_daily
    WHERE loaded_at < '2026-11-01'
    ORDER BY loaded_at DESC
), pulled AS (
    SELECT DISTINCT ON (video_id, date) * FROM video_daily
    WHERE loaded_at >= '2026-11-01' AND date IN ('2026-10-27', '2026-10-28', '2026-10-29', '2026-10-30')
    ORDER BY loaded_at DESC
)
SELECT * REPLACE (loaded_at::TIMESTAMP AS loaded_at)
FROM (
    SELECT *, 'kept' AS change FROM earlier ANTI JOIN pulled USING (video_id, date)
    UNION ALL SELECT *, 'replaced' FROM pulled SEMI JOIN earlier USING (video_id, date)
    UNION ALL SELECT *, 'inserted' FROM pulled ANTI JOIN earlier USING (video_id, date)
)
