-- The report entries that hold a date and ten numbers or nulls, typed by position.
WITH entries AS (
    SELECT response_id, loaded_at, unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS row_index
    FROM (SELECT *, json_extract(body, '$.rows[*]') AS listed FROM usable_responses WHERE feed = 'channel_report')
), parsed AS (
    SELECT *, json_extract_string(entry, '$[0]') AS day,
        json_type(entry, '$[*]')[2:] AS types,
        try_cast(json_extract_string(entry, '$[*]')[2:] AS DOUBLE[]) AS figures,
        [try_cast(trunc(figure) AS BIGINT) FOR figure IN figures] AS counts,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS date
    FROM entries
)
SELECT response_id, row_index::INT AS row_index, date, counts[1] AS views,
    counts[2] AS estimated_minutes_watched, counts[3] AS subscribers_gained, counts[4] AS subscribers_lost,
    counts[3] - counts[4] AS subscribers_net, figures[5] AS estimated_revenue,
    figures[6] AS average_view_duration, figures[7] AS average_view_percentage,
    counts[8] AS likes, counts[9] AS comments, counts[10] AS shares, loaded_at
FROM parsed
WHERE date IS NOT NULL AND len(types) = 10 AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], types)
