-- Submissions with their flags, their address's first report purchase and their type's attributes.
WITH flagged AS (
    SELECT submission_id, email, submitted_at, personality_type, results_url, checkout_url,
        COLUMNS('^clarity_'), submission_source,
        regexp_matches(email, 'staffqa|ourstudio') IS TRUE AS is_test,
        count(email) OVER (PARTITION BY email) > 1 AS is_repeat_taker,
        lag(submission_id) OVER history IS NULL AS is_first_submission,
        lead(submission_id) OVER history IS NULL AS is_latest_submission,
        (SELECT min(created_at) FROM report_purchases WHERE email = taken.email) AS first_purchase_at
    FROM stg_submissions AS taken
    WINDOW history AS (PARTITION BY email ORDER BY submitted_at, submission_id)
)
SELECT flagged.*, date_sub('hour', submitted_at, first_purchase_at) AS hours_to_first_purchase,
    CASE WHEN hours_to_first_purchase >= 192 THEN 'after_7_days'
        WHEN hours_to_first_purchase > 12 THEN 'within_7_days'
        WHEN first_purchase_at IS NOT NULL THEN 'immediate' ELSE 'not_converted' END AS conversion_window,
    typed.* EXCLUDE (submission_id, personality_type)
FROM flagged JOIN taker_type_functions AS typed USING (submission_id)
