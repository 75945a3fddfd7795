-- Sent campaigns without the provider's counts.
SELECT * EXCLUDE (opens, unique_opens, clicks, subscriber_clicks) FROM stg_campaigns
