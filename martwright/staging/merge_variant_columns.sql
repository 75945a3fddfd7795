-- Sent campaigns with rates from either the fractional or the whole-number field.
SELECT campaign_id, sent.emails_sent, opens, unique_opens, clicks, subscriber_clicks,
    coalesce(sent.open_rate, report_summary.open_rate) AS open_rate,
    coalesce(sent.click_rate, report_summary.click_rate) AS click_rate,
    (sent.open_rate IS NULL AND report_summary.open_rate IS NOT NULL)::INT
        + (sent.click_rate IS NULL AND report_summary.click_rate IS NOT NULL)::INT AS recovered_rates
FROM stg_campaigns AS sent JOIN campaigns ON id = campaign_id
