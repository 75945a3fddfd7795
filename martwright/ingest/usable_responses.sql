-- Successful responses whose body is valid JSON, with the body parsed.
SELECT response_id, feed, show_id, try_cast(body AS JSON) AS body, loaded_at::TIMESTAMP AS loaded_at
FROM api_responses
WHERE http_status = 200 AND json_valid(body)
