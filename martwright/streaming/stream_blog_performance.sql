-- The stream ends with the counts of the blog mart.
SELECT * FROM fct_blog_performance
