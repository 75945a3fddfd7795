-- Published posts.
SELECT id AS post_id, slug, title.rendered AS title, date::TIMESTAMP AS published_at,
    modified::TIMESTAMP AS modified_at, link AS url
FROM posts
WHERE status = 'publish'
