-- Each submission to the two forms once, with the name of its form's table.
SELECT DISTINCT id, 'submissions_' || form AS table_name, created_at::TIMESTAMP AS created_at, status, email,
    name.first AS name__first, name.last AS name__last, personality_type, results_url, checkout_url
FROM submissions
WHERE form IN ('standard', 'manual_opt')
