-- Sent campaigns with their send time and the provider's figures.
SELECT id AS campaign_id, settings.title, settings.subject_line,
    CASE WHEN regexp_full_match(send_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_cast(send_time AS TIMESTAMPTZ)::TIMESTAMP END AS sent_at,
    emails_sent, report_summary.opens, report_summary.unique_opens, report_summary.clicks,
    report_summary.subscriber_clicks, report_summary.open_rate__v_double AS open_rate,
    report_summary.click_rate__v_double AS click_rate
FROM campaigns
WHERE status = 'sent'
