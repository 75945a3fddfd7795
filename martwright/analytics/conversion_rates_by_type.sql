-- Conversion of each person's latest cluster, per type.
SELECT personality_type, count(*) AS takers, count(*) FILTER (conversion_type = 'immediate') AS immediate,
    count(*) FILTER (conversion_type = 'delayed') AS delayed, avg(converted::INT) AS conversion_rate,
    median(days_to_conversion::DOUBLE) AS median_days
FROM fct_assessment_conversion
WHERE NOT superseded
GROUP BY personality_type
