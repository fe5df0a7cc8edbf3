-- Latest readable creation time over all raw rows and the count of unreadable ones.
SELECT max(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN try_cast(created_at AS TIMESTAMPTZ) END) AS horizon,
       count(*) FILTER (WHERE created_at IS NOT NULL AND (
            NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
            OR try_cast(created_at AS TIMESTAMPTZ) IS NULL))::BIGINT AS unreadable_rows
FROM pull_requests
