-- Each day's last report of a video's day, set against the report before it.
WITH reports AS (
    SELECT DISTINCT ON (video_id, day, load_day) video_id, loaded_at::DATE AS load_day,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_cast(date AS DATE) END AS day,
        ifnull(estimated_minutes_watched, 0) AS watched
    FROM video_daily
    ORDER BY loaded_at DESC
)
SELECT (later.load_day - later.day)::INT AS age_days, count(*) AS repeats,
    count(*) FILTER (later.watched <> earlier.watched) AS revised,
    sum(abs(later.watched - earlier.watched)) / 60 AS hours_revised, age_days <= 5 AS is_in_lookback
FROM reports AS later
ASOF JOIN reports AS earlier
    ON earlier.video_id = later.video_id AND earlier.day = later.day AND earlier.load_day < later.load_day
GROUP BY age_days
