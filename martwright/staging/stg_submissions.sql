-- Each submission once, with a cleaned email and the scores from its results link.
SELECT id AS submission_id, created_at AS submitted_at,
    lower(regexp_replace(email, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS email,
    name__first AS first_name, name__last AS last_name, personality_type, results_url, checkout_url,
    scores[1] AS clarity_e, scores[2] AS clarity_s, scores[3] AS clarity_t, scores[4] AS clarity_j,
    replace(table_name, 'submissions_', '') AS submission_source
FROM (
    SELECT *, [
        try_cast(regexp_extract(results_url, 'clarity_' || axis || '=([0-9.]+)', 1) AS DOUBLE)
        FOR axis IN ['e', 's', 't', 'j']
    ] AS scores
    FROM ingest_form_submissions
)
