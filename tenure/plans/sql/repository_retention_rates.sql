-- Per repository: eligible new contributors and the share who returned within 180 days.
WITH latest AS (
    SELECT * FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), ev AS (
    SELECT id, "user".id AS user_id, base.repo_id AS repo_id, author_association,
           merged_at IS NOT NULL AS merged,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN epoch_us(try_cast(created_at AS TIMESTAMPTZ)) END AS t
    FROM latest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id, user_id ORDER BY t, id) AS r
    FROM ev WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND t IS NOT NULL
), obs AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY repo_id, user_id ORDER BY r)) // 86400000000 AS gap
    FROM ranked WHERE r <= 3
), feat AS (
    SELECT repo_id, user_id,
           avg(CASE WHEN merged THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_merged,
           arg_max(author_association, r) FILTER (WHERE author_association IS NOT NULL) AS author_association,
           avg(gap)::DOUBLE AS avg_days_between_prs,
           ((max(t) - min(t)) // 86400000000)::BIGINT AS days_to_reach_Nth_pr,
           max(t) AS cutoff
    FROM obs GROUP BY repo_id, user_id HAVING count(*) = 3
), ds AS (
    SELECT f.repo_id,
           EXISTS (SELECT 1 FROM ranked e WHERE e.repo_id = f.repo_id AND e.user_id = f.user_id
                   AND e.t > f.cutoff AND e.t <= f.cutoff + 180 * 86400000000) AS returned
    FROM feat f
    WHERE f.cutoff + 180 * 86400000000 <= (SELECT max(t) FROM ev)
)
SELECT ds.repo_id, p.full_name, count(*)::BIGINT AS contributors,
       count(*) FILTER (WHERE returned)::BIGINT AS returned,
       (count(*) FILTER (WHERE returned) / count(*))::DOUBLE AS return_rate
FROM ds LEFT JOIN repositories p ON p.repo_id = ds.repo_id
GROUP BY ds.repo_id, p.full_name
