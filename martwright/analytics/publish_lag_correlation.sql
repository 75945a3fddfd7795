-- Correlation of daily submissions with earlier publications, over every single day of the series.
WITH sign_ups AS (
    SELECT submitted_at::DATE AS day, count(*) AS y FROM stg_submissions
    WHERE regexp_matches(email, 'staffqa|ourstudio') IS NOT TRUE
    GROUP BY ALL
), series AS (
    SELECT day, content_type, lag_days::INT AS lag_days, day - lag_days::INT AS published_at
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sign_ups),
        (SELECT unnest(['youtube_video', 'blog_post', 'podcast_episode']) AS content_type),
        range(15) AS lags(lag_days)
)
SELECT content_type, lag_days, count(*) AS n_days,
    nullif(corr(coalesce(x, 0), coalesce(y, 0)), 'nan'::DOUBLE) AS correlation
FROM series
LEFT JOIN sign_ups USING (day)
LEFT JOIN (
    SELECT content_type, published_at, count(*) AS x FROM fct_content_calendar GROUP BY ALL
) USING (content_type, published_at)
GROUP BY ALL
