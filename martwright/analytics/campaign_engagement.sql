-- Engagement of each sent campaign from its recipients' activity.
WITH waits AS (
    SELECT campaign_id, email, epoch(min(actioned_at) - sent_at) / 60 AS waited
    FROM stg_email_activity JOIN dim_campaigns USING (campaign_id)
    WHERE action = 'open' AND email IS NOT NULL
    GROUP BY campaign_id, email, sent_at
)
SELECT sent.campaign_id, count(*) FILTER (action = 'open') AS opens, count(*) FILTER (action = 'click') AS clicks,
    count(*) FILTER (action = 'bounce') AS bounces, count(DISTINCT email) FILTER (action = 'open') AS openers,
    count(DISTINCT email) FILTER (action = 'click') AS clickers, clickers / nullif(openers, 0) AS click_to_open,
    (SELECT median(waited) FROM waits WHERE campaign_id = sent.campaign_id) AS median_minutes_to_open
FROM dim_campaigns AS sent LEFT JOIN stg_email_activity USING (campaign_id)
GROUP BY sent.campaign_id
