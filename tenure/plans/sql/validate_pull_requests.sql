-- Rows whose creation time is not a readable ISO-8601 UTC time.
SELECT id, fetched_at, created_at, 'bad_created_at' AS reason
FROM pull_requests
WHERE (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(created_at AS TIMESTAMPTZ) END) IS NULL
