-- Reach and card spend per personality type.
SELECT personality_type, count(*) AS customers, count(*) FILTER (member_status = 'subscribed') AS subscribed,
    count(submission_count) AS takers, count(total_stripe_spend) AS payers,
    coalesce(sum(total_stripe_spend), 0) AS total_spend, total_spend / customers AS spend_per_customer,
    median(total_stripe_spend) AS median_payer_spend
FROM dim_customers
GROUP BY personality_type
