-- Clusters of submissions with the next purchase of the report for their type.
WITH credited AS (
    SELECT submission_id, email, personality_type, first_submitted_at AS submitted_at, last_submitted_at,
        (
            SELECT min(created_at) FROM fct_revenue
            WHERE email = own.email AND created_at > own.last_submitted_at
                AND contains(product_name, 'Trait Atlas Assessment')
                AND regexp_extract_all(product_name, '\b[A-Z]{4}\b')[1] = own.personality_type
        ) AS first_purchase_after_submission,
        last_submitted_at < max(last_submitted_at) OVER (PARTITION BY email) AS superseded
    FROM submission_clusters AS own
)
SELECT *,
    CASE WHEN superseded THEN 'superseded'
        WHEN first_purchase_after_submission < last_submitted_at + INTERVAL 25 HOUR THEN 'immediate'
        WHEN first_purchase_after_submission IS NOT NULL THEN 'delayed' ELSE 'non_converter' END AS conversion_type,
    conversion_type IN ('immediate', 'delayed') AS converted,
    if(converted, first_purchase_after_submission::DATE - last_submitted_at::DATE, NULL) AS days_to_conversion
FROM credited
