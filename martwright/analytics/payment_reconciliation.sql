-- Card-paid orders against the charges that name them.
SELECT coalesce(order_id::VARCHAR, wc_order_id) AS order_ref, order_total, count(charge_id) AS charge_count,
    sum(amount) AS charged_amount,
    CASE WHEN order_id IS NULL THEN 'no_order' WHEN charge_count = 0 THEN 'no_charge'
        WHEN charge_count > 1 THEN 'charged_twice'
        WHEN abs(order_total - charged_amount)::DECIMAL(38, 6) < 0.005 THEN 'matched'
        ELSE 'amount_differs' END AS status
FROM (
    SELECT DISTINCT order_id, order_total FROM stg_order_lines
    WHERE payment_method = 'stripe' AND created_at >= '2022-01-01'
)
FULL JOIN (
    SELECT charge_id, wc_order_id, amount FROM stg_charges WHERE wc_order_id IS NOT NULL
) ON wc_order_id = order_id::VARCHAR
GROUP BY order_id, wc_order_id, order_total
