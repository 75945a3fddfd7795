-- Every activity entry of the distinct, keyed records of sent campaigns.
SELECT lower(regexp_replace(email_address, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
    campaign_id, entry.action, entry.timestamp::TIMESTAMP AS actioned_at, entry.url
FROM (SELECT *, unnest(activity) AS entry FROM (SELECT DISTINCT * FROM email_activity))
WHERE email_id <> '' AND campaign_id IN (SELECT campaign_id FROM stg_campaigns)
