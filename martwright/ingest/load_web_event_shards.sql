-- What each day's shard of the web event export holds.
SELECT date, count(*) AS events, count(*) FILTER (event_name = 'page_view') AS page_views,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    count(*) FILTER (loaded_at::DATE > date + 1) AS late_events
FROM dated_web_events
WHERE date IS NOT NULL
GROUP BY date
