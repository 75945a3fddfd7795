-- Accounts from the transitive closure of "paid for an order of".
WITH RECURSIVE links AS (
    SELECT unnest([paid.email, ordered.email]) AS here, unnest([ordered.email, paid.email]) AS there
    FROM stg_charges AS paid JOIN stg_order_lines AS ordered ON order_id::VARCHAR = wc_order_id
    WHERE paid.email <> '' AND ordered.email <> ''
), people AS (
    SELECT email, sum(amount) AS spend
    FROM (SELECT email, amount FROM stg_charges UNION ALL SELECT email, 0 FROM stg_order_lines)
    WHERE email <> ''
    GROUP BY email
), reach AS (
    SELECT email, email AS reached FROM people
    UNION SELECT email, there FROM reach JOIN links ON here = reached
)
SELECT reach.email, min(reached) AS account, count(*) AS account_emails, sum(spend) AS account_spend
FROM reach JOIN people ON people.email = reached
GROUP BY reach.email
