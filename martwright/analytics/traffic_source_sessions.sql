-- Visits per month and the first source and medium that their page views name.
WITH flagged AS (
    SELECT user_pseudo_id, event_timestamp AS micros, event_name = 'page_view' AS is_view,
        source || ' / ' || medium AS origin,
        coalesce(event_timestamp - lag(event_timestamp) OVER visitor > 1800000000, true) AS opens
    FROM unpacked_web_events WHERE user_pseudo_id IS NOT NULL
    WINDOW visitor AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
), visits AS (
    SELECT number, min(micros) AS began, max(micros) AS ended, count(*) FILTER (is_view) AS views,
        first(origin ORDER BY micros, origin) FILTER (is_view AND origin IS NOT NULL) AS source_medium
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_pseudo_id ORDER BY micros) AS number FROM flagged)
    GROUP BY user_pseudo_id, number
)
SELECT strftime(make_timestamp(began), '%Y-%m') AS year_month, source_medium, count(*) AS sessions,
    count(*) FILTER (number = 1) AS first_visits, count(*) FILTER (views = 1) AS single_page_sessions,
    sum(views)::BIGINT AS page_views, avg((ended - began) / 60e6) AS mean_minutes
FROM visits GROUP BY ALL
