-- Each submission with the earliest order of its own report in the following 720 hours.
SELECT DISTINCT ON (submission_id) submission_id, email, personality_type, submitted_at, order_id,
    created_at AS purchased_at
FROM stg_submissions JOIN stg_order_lines USING (email)
WHERE created_at > submitted_at AND created_at <= submitted_at + INTERVAL 720 HOUR
    AND contains(product_name, 'Trait Atlas Assessment')
    AND regexp_extract_all(product_name, '\b[A-Z]{4}\b')[1] = personality_type
ORDER BY created_at, order_id
