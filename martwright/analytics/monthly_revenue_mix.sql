-- Revenue per month, platform and currency, with each platform's share.
SELECT *, if(sum(amount) OVER peers >= 0.005, amount / sum(amount) OVER peers, NULL) AS platform_share
FROM (
    SELECT strftime(created_at, '%Y-%m') AS year_month, platform, currency, count(*) AS transactions,
        count(DISTINCT nullif(email, '')) AS payers, coalesce(sum(amount), 0) AS amount
    FROM revenue_by_transaction
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY year_month, currency)
