-- What a load of the mailing list stores for each sent campaign.
SELECT campaigns.id AS campaign_id,
    count(*) FILTER (email_id <> '') AS records_loaded,
    count(records.campaign_id) - records_loaded AS records_rejected,
    coalesce(sum(len(activity)) FILTER (email_id <> ''), 0)::BIGINT AS child_rows,
    count(members.id) FILTER (email_id <> '') AS known_members
FROM campaigns
LEFT JOIN (SELECT DISTINCT * FROM email_activity) AS records ON records.campaign_id = campaigns.id
LEFT JOIN members ON members.id = records.email_id
WHERE campaigns.status = 'sent'
GROUP BY campaigns.id
