-- Cleaned PR records: placeholders for missing text, text times read as UTC.
SELECT id, "user".id AS user_id, "user".login AS user_login, coalesce(title, 'no_title') AS title,
       coalesce(body, 'no_description') AS body, author_association,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_at, CASE WHEN regexp_full_match(merged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(merged_at AS TIMESTAMPTZ) END AS merged_at, CASE WHEN regexp_full_match(closed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(closed_at AS TIMESTAMPTZ) END AS closed_at,
       CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(updated_at AS TIMESTAMPTZ) END AS updated_at, state
FROM pull_requests
