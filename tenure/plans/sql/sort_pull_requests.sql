-- Records numbered in order of author login, creation time, id and fetch time, nulls last.
WITH r AS (SELECT "user".login AS user_login, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_at, id, fetched_at FROM pull_requests)
SELECT row_number() OVER (ORDER BY user_login NULLS LAST, created_at NULLS LAST, id NULLS LAST, fetched_at NULLS LAST)::BIGINT AS position,
       user_login, created_at, id, fetched_at
FROM r
