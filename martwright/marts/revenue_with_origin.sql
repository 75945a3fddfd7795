-- The rows of the revenue mart, each with the source that it came from.
SELECT 'charge' AS origin, charge_id AS transaction_id, paid.email, amount, paid.currency, paid.created_at,
    payment_method_type, product_name,
    if(wc_order_id IS NOT NULL, 'woocommerce',
        if(vendor ILIKE 'learnworlds' OR invoice IS NOT NULL, 'learnworlds', 'unknown')) AS platform
FROM stg_charges AS paid LEFT JOIN stg_order_lines ON order_id::VARCHAR = wc_order_id
UNION ALL BY NAME
SELECT 'video' AS origin, strftime(date, '%Y-%m-%d') AS transaction_id, sum(estimated_revenue) AS amount,
    'usd' AS currency, date::TIMESTAMP AS created_at, 'youtube' AS platform
FROM stg_video_daily WHERE estimated_revenue > 0 GROUP BY ALL
UNION ALL BY NAME
SELECT 'order' AS origin, order_id::VARCHAR AS transaction_id, email, order_total AS amount, currency,
    created_at, payment_method AS payment_method_type, product_name, 'woocommerce' AS platform
FROM stg_order_lines WHERE payment_method IN ('ppcp-gateway', 'woocommerce_payments')
