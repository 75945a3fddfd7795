-- Every known address with its salted pseudonym.
WITH known AS (
    SELECT DISTINCT lower(regexp_replace(typed, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email
    FROM (
        SELECT email_address AS typed FROM members
        UNION SELECT email FROM submissions
        UNION SELECT billing.email FROM shop_orders
        UNION SELECT customer['email'] FROM charges
    )
)
SELECT email, 'user_' || md5('demo-salt:' || email)[:10] || '@example.com' AS pseudonym,
    count(*) OVER (PARTITION BY pseudonym) > 1 AS collides
FROM known
WHERE email <> ''
