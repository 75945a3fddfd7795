-- Labelled daily metrics without the title.
SELECT * EXCLUDE (title) FROM fct_video_daily
