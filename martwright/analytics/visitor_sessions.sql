-- Each visitor's events cut wherever more than thirty minutes pass.
WITH paced AS (
    SELECT *, if(event_name = 'page_view', page_location, NULL) AS page,
        event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause
    FROM unpacked_web_events
    WHERE user_pseudo_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
        AS session_number
    FROM paced
)
SELECT user_pseudo_id, session_number, make_timestamp(min(event_timestamp)) AS started_at,
    make_timestamp(max(event_timestamp)) AS ended_at, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    first(page ORDER BY event_timestamp, page) FILTER (page IS NOT NULL) AS landing_page,
    last(page ORDER BY event_timestamp, page) FILTER (page IS NOT NULL) AS exit_page,
    session_number = count(*) OVER (PARTITION BY user_pseudo_id) AS is_latest
FROM numbered
GROUP BY user_pseudo_id, session_number
