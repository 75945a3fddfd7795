-- Dated shop sales of a report to people other than staff.
SELECT email, created_at, transaction_id
FROM fct_revenue
WHERE platform = 'woocommerce' AND product_name ILIKE '%trait atlas assessment%' AND created_at IS NOT NULL
    AND NOT regexp_matches(email, 'staffqa|ourstudio')
