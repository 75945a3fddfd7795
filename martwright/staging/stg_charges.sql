-- Paid charges that were not refunded in full, in major units.
SELECT id AS charge_id, payment_intent AS payment_intent_id, payment_method AS payment_method_id,
    payer.id AS customer_id,
    lower(regexp_replace(payer.email, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
    COLUMNS('^amount') / 100, currency, status, disputed, captured,
    make_timestamp(created * 1000000) AS created_at, description, method.type AS payment_method_type,
    method.card.brand AS card_brand, method.card.country AS card_country, method.card.last4 AS card_last4,
    metadata.order_id AS wc_order_id, metadata.vendor, invoice
FROM (SELECT * RENAME (customer AS payer, payment_method_details AS method) FROM charges)
WHERE created >= epoch(TIMESTAMP '2022-01-01') AND paid AND NOT refunded
