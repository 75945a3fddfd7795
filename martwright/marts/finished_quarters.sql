-- Finished quarters with their video's cumulative hours, its type, and whether it is a core exercise.
SELECT video_id, quarter_number, watch_hours, content_type,
    sum(watch_hours) OVER (PARTITION BY video_id ORDER BY quarter_number) AS hours_so_far,
    content_type = 'exercise'
        AND exercise_category IN ('Basics', 'Breathing', 'Evening', 'Focus', 'Journaling', 'Walking') AS is_core
FROM fct_video_quarters JOIN dim_videos USING (video_id)
WHERE is_complete_quarter
