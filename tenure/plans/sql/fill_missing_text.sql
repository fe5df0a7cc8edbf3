-- Null titles and descriptions replaced by placeholders; everything else unchanged.
SELECT id, fetched_at, coalesce(title, 'no_title') AS title, coalesce(body, 'no_description') AS body
FROM pull_requests
