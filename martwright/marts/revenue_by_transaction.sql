-- The revenue mart with the rows of each payment folded into one.
SELECT origin, transaction_id, email, amount, currency, created_at, platform, count(*) AS revenue_rows,
    string_agg(DISTINCT product_name, ' | ' ORDER BY product_name) AS product_names
FROM revenue_with_origin
GROUP BY ALL
