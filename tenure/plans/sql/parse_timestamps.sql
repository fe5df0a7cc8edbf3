-- Text time columns read as UTC instants; unreadable text becomes null.
SELECT id, fetched_at, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_at, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(updated_at AS TIMESTAMPTZ) END AS updated_at,
       CASE WHEN regexp_full_match(closed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(closed_at AS TIMESTAMPTZ) END AS closed_at, CASE WHEN regexp_full_match(merged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(merged_at AS TIMESTAMPTZ) END AS merged_at
FROM pull_requests
