-- Latest stored snapshots merged with collected page records: newest readable updated_at, then fetched_at.
WITH stored AS (
    SELECT id, state, updated_at, merged_at, "user".id AS user_id, fetched_at, 'table' AS origin, 1 AS stored_rank
    FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), pages AS (
    SELECT requested_at, unnest(from_json(payload,
        '[{"id":"BIGINT","state":"VARCHAR","updated_at":"VARCHAR","merged_at":"VARCHAR","user":{"id":"BIGINT"}}]')) AS r
    FROM pr_pages WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), incoming AS (
    SELECT r.id AS id, r.state AS state, r.updated_at AS updated_at, r.merged_at AS merged_at,
           r."user".id AS user_id, requested_at AS fetched_at, 'pages' AS origin, 0 AS stored_rank
    FROM pages
), cand AS (
    SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                   THEN try_cast(updated_at AS TIMESTAMPTZ) END AS upd
    FROM (SELECT * FROM stored UNION ALL SELECT * FROM incoming)
)
SELECT id, state, updated_at, merged_at, user_id, fetched_at, origin FROM cand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY upd IS NULL, upd DESC, fetched_at DESC, stored_rank DESC) = 1
