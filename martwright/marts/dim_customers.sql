-- Members with their assessments, orders and card spend.
SELECT member.email, newest.first_name, member.personality_type, member.results_url,
    member.status AS member_status, signup_source, subscribed_at, opted_in_at, avg_open_rate, avg_click_rate,
    (SELECT min(submitted_at) FROM stg_submissions WHERE email = member.email) AS first_submission_date,
    (SELECT sum(1)::BIGINT FROM stg_submissions WHERE email = member.email) AS submission_count,
    COLUMNS('^clarity_.$') AS 'latest_\0',
    (SELECT sum(line_total) FROM stg_order_lines WHERE email = member.email) AS total_wc_spend,
    (SELECT min(created_at) FROM stg_order_lines WHERE email = member.email) AS first_purchase_date,
    nullif((SELECT count(DISTINCT order_id) FROM stg_order_lines WHERE email = member.email), 0) AS purchase_count,
    (SELECT sum(amount) FROM stg_charges WHERE email = member.email) AS total_stripe_spend
FROM stg_members AS member
LEFT JOIN (
    SELECT DISTINCT ON (email) * FROM stg_submissions ORDER BY submitted_at DESC, submission_id DESC
) AS newest ON newest.email = member.email
