-- Not-null and uniqueness tests of the sources, from counts per tested value.
WITH tested AS (
    SELECT table_name, column_name, value, count(*) AS n, unnest(tests) AS test
    FROM (
        SELECT 'video_daily' AS table_name, 'video_id' AS column_name, video_id AS value, ['not_null'] AS tests
        FROM video_daily
        UNION ALL SELECT 'members', 'email_address', email_address, ['not_null', 'unique'] FROM members
        UNION ALL SELECT 'campaigns', 'id', id, ['not_null', 'unique'] FROM campaigns
        UNION ALL SELECT 'shop_orders', 'billing__email', billing.email, ['not_null'] FROM shop_orders
        UNION ALL SELECT 'submissions', 'id', id, ['not_null', 'unique'] FROM submissions WHERE form = 'standard'
    )
    GROUP BY table_name, column_name, value, tests
)
SELECT table_name, column_name, test, sum(n)::BIGINT AS rows_tested,
    sum(CASE WHEN test = 'not_null' AND value IS NULL THEN n
        WHEN test = 'unique' AND value IS NOT NULL AND n > 1 THEN 1 ELSE 0 END)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM tested
GROUP BY table_name, column_name, test
