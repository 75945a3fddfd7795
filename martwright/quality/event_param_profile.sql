-- Parameter entries counted per event first, then per event name.
WITH per_event AS (
    SELECT event_name, entry.key AS param_key, event, named_alike, count(*) AS n,
        count(entry.value.string_value) AS texts, count(entry.value.int_value) AS ints
    FROM (
        SELECT *, unnest(event_params) AS entry
        FROM (
            SELECT *, row_number() OVER () AS event, count(*) OVER (PARTITION BY event_name) AS named_alike
            FROM web_events
        )
    )
    WHERE param_key IS NOT NULL
    GROUP BY ALL
)
SELECT event_name, param_key, sum(n)::BIGINT AS entries, sum(texts)::BIGINT AS text_entries,
    sum(ints)::BIGINT AS int_entries, count(*) AS events_with_key, count(*) FILTER (n > 1) AS events_with_repeat,
    max(named_alike) - count(*) AS events_without_key
FROM per_event
GROUP BY ALL
