-- Whole days since the same author's previous PR, floored.
WITH latest AS (
    SELECT * FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), ev AS (
    SELECT id, "user".id AS user_id, base.repo_id AS repo_id, author_association,
           merged_at IS NOT NULL AS merged,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN try_cast(created_at AS TIMESTAMPTZ) END AS ts
    FROM latest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, id) AS pr_rank,
           count(*) OVER (PARTITION BY user_id) AS n_prs
    FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, user_id, pr_rank::BIGINT AS pr_rank,
       ((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY pr_rank))) // 86400000000)::BIGINT AS days_since_prev
FROM ranked
