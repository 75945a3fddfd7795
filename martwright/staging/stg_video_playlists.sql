-- The distinct playlist memberships.
SELECT DISTINCT * EXCLUDE (loaded_at) FROM playlist_items
