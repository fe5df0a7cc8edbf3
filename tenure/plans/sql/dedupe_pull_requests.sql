-- Latest snapshot of each PR id.
SELECT id, number, state, "user".id AS user_id, created_at, updated_at, closed_at, merged_at,
       author_association, fetched_at
FROM pull_requests
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
