-- Every submission tried against every later report purchase of its address.
SELECT DISTINCT ON (submission_id) submission_id, taken.email, submitted_at, created_at AS next_purchase_at,
    transaction_id, date_sub('hour', submitted_at, created_at) AS hours_to_purchase
FROM stg_submissions AS taken
LEFT JOIN report_purchases AS bought ON bought.email = taken.email AND created_at > submitted_at
ORDER BY created_at, transaction_id
