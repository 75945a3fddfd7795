-- The categories and tags of published posts, each with its place in the list and its post.
SELECT id AS post_id, child_table, (generate_subscripts(terms, 1) - 1)::INT AS list_index,
    unnest(terms) AS term_id, slug, title.rendered AS title__rendered
FROM (
    SELECT *, 'posts__categories' AS child_table, categories AS terms FROM posts
    UNION ALL SELECT *, 'posts__tags', tags FROM posts
)
WHERE status = 'publish'
