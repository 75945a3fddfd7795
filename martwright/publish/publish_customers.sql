-- Customers with pseudonyms and scaled spend. Millionths times 137 keeps the halves exact.
SELECT * REPLACE (
    'user_' || md5(email)[:10] || '@example.com' AS email,
    round_even(round(total_wc_spend * 1e6) * 137 / 1e6, 0) / 100 AS total_wc_spend,
    round_even(round(total_stripe_spend * 1e6) * 137 / 1e6, 0) / 100 AS total_stripe_spend
)
FROM dim_customers
