-- Monthly and cumulative hours over an unbroken run of months.
WITH monthly AS (
    SELECT year_month, coalesce(sum(watch_hours) FILTER (content_type = 'exercise'), 0) AS exercise_hours,
        coalesce(sum(watch_hours) FILTER (content_type = 'other'), 0) AS other_hours
    FROM (
        SELECT strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)), '%Y-%m') AS year_month
        FROM (SELECT strptime(year_month, '%Y-%m') AS day FROM fct_monthly_watch_hours)
    )
    LEFT JOIN fct_monthly_watch_hours USING (year_month)
    GROUP BY year_month
)
SELECT *, sum(exercise_hours) OVER so_far AS cumulative_exercise, sum(other_hours) OVER so_far AS cumulative_other,
    sum(exercise_hours + other_hours) OVER so_far AS cumulative_total
FROM monthly
WINDOW so_far AS (ORDER BY year_month)
