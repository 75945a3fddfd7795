-- The latest report of each day, with missing figures as zero.
SELECT date, ifnull(COLUMNS(* EXCLUDE (date)), 0) AS '\0'
FROM (
    SELECT DISTINCT ON (date) date, views, estimated_minutes_watched / 60 AS watch_hours, subscribers_gained,
        subscribers_lost, subscribers_net, estimated_revenue, likes, comments, shares
    FROM ingest_channel_daily
    ORDER BY loaded_at DESC, response_id DESC, row_index DESC
)
