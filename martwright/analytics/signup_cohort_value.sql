-- Card spend per month of joining, currency and quarter since the member joined.
WITH joined AS (
    SELECT email, coalesce(subscribed_at, opted_in_at)::DATE AS joined_on, last_day(joined_on) AS month_end
    FROM stg_members WHERE email <> ''
), all_charges AS (
    SELECT lower(regexp_replace(customer['email'], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
        currency, amount / 100 AS amount, make_timestamp(created * 1000000) AS created_at
    FROM charges WHERE paid AND NOT refunded
), paid AS (
    SELECT j.*, c.currency, c.amount, c.created_at::DATE AS day,
        unnest(generate_series(1, date_diff('month', joined_on, c.created_at::DATE) // 3 + 1)) AS quarter
    FROM joined j JOIN all_charges c USING (email)
)
SELECT strftime(month_end, '%Y-%m') AS signup_month, currency, quarter::INT AS quarter_number, size AS members,
    count(DISTINCT email) AS payers, sum(amount) AS spend,
    sum(sum(amount)) OVER (PARTITION BY month_end, currency ORDER BY quarter) / size AS cumulative_spend_per_member,
    month_end + to_months(3 * quarter::INT) <= DATE '2026-11-01' AS is_complete_quarter
FROM paid JOIN (SELECT month_end, count(*) AS size FROM joined GROUP BY month_end) USING (month_end)
WHERE day >= joined_on + to_months(3 * quarter::INT - 3) AND day < joined_on + to_months(3 * quarter::INT)
GROUP BY month_end, currency, quarter, size
