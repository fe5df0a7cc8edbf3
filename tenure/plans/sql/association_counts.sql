-- Contributors per non-null author association.
WITH ds AS (
    WITH latest AS (
        SELECT * FROM pull_requests
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
    ), ev AS (
        SELECT id, "user".id AS user_id, author_association, merged_at IS NOT NULL AS merged,
               CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                    THEN epoch_us(try_cast(created_at AS TIMESTAMPTZ)) END AS t
        FROM latest
    ), bounds AS (SELECT max(t) AS horizon FROM ev),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, id) AS r
        FROM ev WHERE user_id IS NOT NULL AND t IS NOT NULL
    ), obs AS (
        SELECT *, (t - lag(t) OVER (PARTITION BY user_id ORDER BY r)) // 86400000000 AS gap
        FROM ranked WHERE r <= 3
    ), feat AS (
        SELECT user_id,
               count(*)::BIGINT AS n_obs_prs,
               avg(CASE WHEN merged THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_merged,
               arg_max(author_association, r) FILTER (WHERE author_association IS NOT NULL) AS author_association,
               avg(gap)::DOUBLE AS avg_days_between_prs,
               ((max(t) - min(t)) // 86400000000)::BIGINT AS days_to_reach_Nth_pr,
               max(t) AS cutoff
        FROM obs GROUP BY user_id HAVING count(*) = 3
    )
    SELECT f.user_id, f.n_obs_prs, f.frac_merged, f.author_association, f.avg_days_between_prs,
           f.days_to_reach_Nth_pr,
           CASE WHEN EXISTS (
               SELECT 1 FROM ranked e
               WHERE e.user_id = f.user_id AND e.t > f.cutoff AND e.t <= f.cutoff + 180 * 86400000000
           ) THEN 1 ELSE 0 END::INTEGER AS label
    FROM feat f, bounds
    WHERE f.cutoff + 180 * 86400000000 <= bounds.horizon
)
SELECT author_association, count(*)::BIGINT AS count FROM ds WHERE author_association IS NOT NULL GROUP BY 1
