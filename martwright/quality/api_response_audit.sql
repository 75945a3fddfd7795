-- Failed, unreadable and usable responses per feed and day.
SELECT feed, loaded_at::DATE AS load_day, count(*) AS responses, count(*) FILTER (http_status <> 200) AS failed,
    responses - failed - count(listed) AS unreadable, count(listed) AS usable,
    coalesce(sum(json_array_length(listed)), 0)::BIGINT AS entries
FROM api_responses
LEFT JOIN (
    SELECT response_id, json_extract(body, if(feed = 'channel_report', '$.rows', '$.items')) AS listed
    FROM usable_responses
    WHERE json_type(listed) = 'ARRAY'
) USING (response_id)
GROUP BY feed, load_day
