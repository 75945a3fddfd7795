-- All charges since 2022 with their nested fields flattened.
SELECT * EXCLUDE (customer, payment_method_details, metadata, loaded_at),
    customer['id'] AS customer__id, customer['email'] AS customer__email,
    payment_method_details.type AS payment_method_details__type,
    payment_method_details.card.brand AS payment_method_details__card__brand,
    payment_method_details.card.country AS payment_method_details__card__country,
    payment_method_details.card.last4 AS payment_method_details__card__last4,
    metadata.order_id AS metadata__order_id, metadata.vendor AS metadata__vendor,
    loaded_at::TIMESTAMP AS loaded_at
FROM charges
WHERE created >= epoch(TIMESTAMP '2022-01-01')
