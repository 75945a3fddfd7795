-- The counted card charges of each month and currency, less their partial refunds.
SELECT strftime(created_at, '%Y-%m') AS year_month, currency, count(*) AS charges,
    count(*) FILTER (amount_refunded > 0) AS partly_refunded, count(*) FILTER (disputed) AS disputed,
    sum(amount) AS gross, coalesce(sum(amount_refunded), 0) AS refunded, gross - refunded AS net
FROM stg_charges
GROUP BY year_month, currency
