-- The type of each cluster of submissions next to that of the same person's cluster before it.
SELECT earlier_type, personality_type AS later_type, count(*) AS retakes,
    avg(date_diff('day', earlier_at::DATE, submitted_at::DATE)) AS mean_days_between,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier_type) AS share_of_earlier_type
FROM (
    SELECT *, lag(personality_type) OVER person AS earlier_type, lag(last_submitted_at) OVER person AS earlier_at
    FROM fct_assessment_conversion
    WHERE email <> '' AND regexp_full_match(personality_type, '[EI][NS][FT][JP]')
    WINDOW person AS (PARTITION BY email ORDER BY submitted_at)
)
WHERE earlier_type IS NOT NULL
GROUP BY earlier_type, personality_type
