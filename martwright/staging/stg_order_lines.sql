-- Paid orders, once per line item or once if they have none.
SELECT id AS order_id,
    lower(regexp_replace(billing.email, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
    status AS order_status, try_cast(regexp_extract(total, '^-?\d+(\.\d+)?$') AS DOUBLE) AS order_total,
    lower(replace(currency_symbol, '$', 'usd')) AS currency, payment_method, payment_method_title,
    date_created::TIMESTAMP AS created_at, date_paid::TIMESTAMP AS paid_at, transaction_id AS stripe_charge_id,
    line.name AS product_name, line.product_id, line.quantity,
    try_cast(regexp_extract(line.total, '^-?\d+(\.\d+)?$') AS DOUBLE) AS line_total
FROM (
    SELECT *, unnest(CASE WHEN len(line_items) > 0 THEN line_items ELSE [NULL] END) AS line
    FROM (SELECT DISTINCT * FROM shop_orders WHERE status IN ('completed', 'processing'))
)
