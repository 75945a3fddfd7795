-- The usable pages of the payment, shop and blog resources, with their lists.
SELECT feed, loaded_at::TIMESTAMP AS loaded_at, response_id, json_extract(listed, '$[*]') AS listed
FROM (
    SELECT *, json_extract(try_cast(body AS JSON), if(feed LIKE 'payment%', '$.data', '$')) AS listed
    FROM resource_pages
    WHERE http_status = 200 AND regexp_full_match(feed, 'payment_(customers|intents|invoices|subscriptions|products|prices)'
        || '|shop_(customers|products)|blog_(pages|categories|tags)')
)
WHERE json_type(listed) = 'ARRAY'
