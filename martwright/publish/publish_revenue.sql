-- Revenue with pseudonyms and scaled amounts. Millionths times 137 keeps the halves exact.
SELECT * REPLACE (
    'user_' || md5(email)[:10] || '@example.com' AS email,
    round_even(round(amount * 1e6) * 137 / 1e6, 0) / 100 AS amount
)
FROM fct_revenue
