-- Each person's submissions grouped under the latest one that followed a pause of 25 hours or more.
WITH paced AS (
    SELECT *, submitted_at < lag(submitted_at) OVER history + INTERVAL 25 HOUR AS is_retake
    FROM stg_submissions
    WHERE NOT regexp_matches(email, 'staffqa|ourstudio')
    WINDOW history AS (PARTITION BY email ORDER BY submitted_at, submission_id)
)
SELECT opener.submission_id, paced.email, opener.submitted_at AS first_submitted_at,
    max(paced.submitted_at) AS last_submitted_at,
    last(paced.personality_type ORDER BY paced.submitted_at, paced.submission_id) AS personality_type,
    count(*) AS submission_count
FROM paced
ASOF JOIN (SELECT * FROM paced WHERE is_retake IS NOT TRUE) AS opener
    ON opener.email = paced.email AND opener.submitted_at <= paced.submitted_at
GROUP BY ALL
