-- Every line item of every order, with its place in the list and its order.
SELECT order_id, line_index::INT AS line_index, line.*, status, billing__email, order_total
FROM (
    SELECT id AS order_id, generate_subscripts(line_items, 1) - 1 AS line_index, unnest(line_items) AS line,
        status, billing.email AS billing__email, total AS order_total
    FROM (SELECT DISTINCT * FROM shop_orders)
)
