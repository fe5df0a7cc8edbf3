-- The five early-signal features of every eligible author, without label or censoring.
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
), obs AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY pr_rank))) // 86400000000 AS gap
    FROM ranked WHERE n_prs >= 3 AND pr_rank <= 3
)
SELECT user_id, count(*)::BIGINT AS n_obs_prs,
       avg(CASE WHEN merged THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_merged,
       arg_max(author_association, pr_rank) FILTER (WHERE author_association IS NOT NULL) AS author_association,
       avg(gap)::DOUBLE AS avg_days_between_prs,
       ((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000)::BIGINT AS days_to_reach_Nth_pr
FROM obs GROUP BY user_id
