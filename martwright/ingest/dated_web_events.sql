-- Web events with their day, which is null unless event_date is a real yyyyMMdd date.
SELECT *, CASE WHEN regexp_full_match(event_date, '\d{8}') THEN try_strptime(event_date, '%Y%m%d')::DATE END AS date
FROM web_events
