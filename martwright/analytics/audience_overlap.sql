-- People and card spend per combination of sources.
SELECT 'member' IN roles AS is_member, 'taker' IN roles AS is_taker, 'buyer' IN roles AS is_buyer,
    'payer' IN roles AS is_payer, count(*) AS people, sum(spend) AS card_spend
FROM (
    SELECT list(DISTINCT role) AS roles, sum(amount) AS spend
    FROM (
        SELECT email, 'payer' AS role, amount FROM stg_charges
        UNION ALL SELECT email, 'member', 0 FROM stg_members
        UNION ALL SELECT email, 'taker', 0 FROM stg_submissions
        UNION ALL SELECT email, 'buyer', 0 FROM stg_order_lines
    )
    WHERE email <> ''
    GROUP BY email
)
GROUP BY ALL
