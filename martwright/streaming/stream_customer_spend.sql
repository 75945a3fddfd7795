-- Card spend per payer and currency.
SELECT email, currency, count(*) AS charge_count, sum(amount) AS total_spend,
    min(created_at) AS first_charge_at, max(created_at) AS last_charge_at
FROM stg_charges
WHERE email IS NOT NULL
GROUP BY ALL
