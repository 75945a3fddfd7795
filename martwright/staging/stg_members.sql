-- The most recently changed contact of each cleaned address.
SELECT DISTINCT ON (email)
    lower(regexp_replace(email_address, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
    id AS member_id, status, source AS signup_source, timestamp_signup::TIMESTAMP AS subscribed_at,
    timestamp_opt::TIMESTAMP AS opted_in_at, last_changed::TIMESTAMP AS last_changed_at,
    merge_fields.fname AS first_name, merge_fields.ptype AS personality_type,
    merge_fields.pdaurl AS results_url, stats.avg_open_rate, stats.avg_click_rate
FROM members
ORDER BY last_changed DESC NULLS LAST, id DESC
