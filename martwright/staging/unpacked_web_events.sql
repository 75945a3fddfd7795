-- Web events with the text of the first page_location, source and medium in their parameters.
SELECT date, event_timestamp, event_name, user_pseudo_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS page_location,
    [p.value.string_value FOR p IN event_params IF p.key = 'source'][1] AS source,
    [p.value.string_value FOR p IN event_params IF p.key = 'medium'][1] AS medium
FROM dated_web_events
