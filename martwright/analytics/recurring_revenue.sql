-- Per currency and month, the subscriptions of the latest snapshot that started, ended and still ran.
WITH entries AS (
    SELECT response_id, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (FROM resource_snapshots WHERE feed = 'payment_subscriptions' QUALIFY loaded_at = max(loaded_at) OVER ())
), records AS (
    -- Of a repeated key, the last value counts.
    SELECT DISTINCT ON (entry ->> 'id') entry,
        list_reverse(json_extract_string(entry, '$.*'))[list_position(list_reverse(json_keys(entry)), 'status')] AS status
    FROM entries WHERE (entry ->> 'id') <> '' ORDER BY response_id DESC, place DESC
), subscriptions AS (
    SELECT entry ->> 'currency' AS currency,
        if(json_type(entry, '$.start_date') LIKE '%BIGINT', try_cast(entry ->> 'start_date' AS BIGINT), NULL) AS starts,
        if(json_type(entry, '$.ended_at') LIKE '%BIGINT', try_cast(entry ->> 'ended_at' AS BIGINT), NULL) AS ends,
        date_trunc('month', make_timestamp(starts * 1000000)) AS start_month,
        date_trunc('month', make_timestamp(ends * 1000000)) AS end_month,
        coalesce(list_sum([
            try_cast(item ->> 'quantity' AS DOUBLE) * try_cast(item ->> '$.price.unit_amount' AS DOUBLE) / 100
                * (MAP {'day': 365, 'week': 52, 'month': 12, 'year': 1})[item ->> '$.price.recurring.interval'] / 12
                / try_cast(item ->> '$.price.recurring.interval_count' AS DOUBLE)
            FOR item IN json_extract(entry, '$.items.data[*]')
            IF regexp_full_match((item -> 'quantity') || ' ' || (item -> '$.price.unit_amount') || ' '
                || (item -> '$.price.recurring.interval_count'), '([1-9]\d* ?)+')
        ]), 0) AS worth
    FROM records
    WHERE coalesce(status, '') NOT IN ('incomplete', 'incomplete_expired', 'trialing') AND coalesce(ends, starts) >= starts
), months AS (
    SELECT currency, unnest(generate_series(min(start_month), TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS first_day
    FROM subscriptions GROUP BY currency
), paired AS (
    SELECT m.currency, first_day, worth, start_month = first_day AS is_new, end_month = first_day AS is_lost,
        start_month <= first_day AND coalesce(end_month > first_day, true) AS is_active
    FROM months m JOIN subscriptions s ON m.currency IS NOT DISTINCT FROM s.currency
)
SELECT currency, strftime(first_day, '%Y-%m') AS month, count(*) FILTER (is_new) AS started,
    count(*) FILTER (is_lost) AS ended, count(*) FILTER (is_active) AS active, sum(if(is_new, worth, 0)) AS new_mrr,
    sum(if(is_lost, worth, 0)) AS lost_mrr, sum(if(is_active, worth, 0)) AS mrr
FROM paired GROUP BY currency, first_day
