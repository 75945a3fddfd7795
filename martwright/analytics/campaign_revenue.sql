-- Each paid order credited to the campaign that its buyer last clicked in the week before.
SELECT campaign_id, currency, count(*) AS orders, count(DISTINCT email) AS buyers,
    coalesce(sum(order_total), 0) AS revenue,
    avg((epoch_us(created_at) - epoch_us(actioned_at)) / 3600e6) AS mean_hours_to_order
FROM (
    SELECT o.*, c.campaign_id, c.actioned_at
    FROM stg_order_lines o
    JOIN stg_email_activity c ON c.email = o.email AND c.action = 'click'
        AND c.actioned_at < o.created_at AND c.actioned_at >= o.created_at - INTERVAL 168 HOUR
    WHERE o.email <> ''
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.actioned_at DESC, c.campaign_id) = 1
)
GROUP BY campaign_id, currency
