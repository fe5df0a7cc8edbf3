-- The repository of each contributor's third PR as it stood then, by counting its PRs for every contributor.
WITH latest AS (
    SELECT * FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), ev AS (
    SELECT id, "user".id AS user_id, base.repo_id AS repo_id,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN epoch_us(try_cast(created_at AS TIMESTAMPTZ)) END AS t,
           CASE WHEN regexp_full_match(merged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN epoch_us(try_cast(merged_at AS TIMESTAMPTZ)) END AS m
    FROM latest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, id) AS r
    FROM ev WHERE user_id IS NOT NULL AND t IS NOT NULL
), third AS (
    SELECT user_id, max(t) AS cutoff, max(repo_id) FILTER (WHERE r = 3) AS repo_id,
           count(DISTINCT repo_id) AS repos_in_first_prs
    FROM ranked WHERE r <= 3 GROUP BY user_id HAVING count(*) = 3
), counted AS (
    SELECT x.user_id, count(e.id) AS prs_before, count(e.id) FILTER (WHERE e.m < x.cutoff) AS merged
    FROM third x LEFT JOIN ev e
      ON e.repo_id = x.repo_id AND e.t < x.cutoff AND e.t >= x.cutoff - 180 * 86400000000
    GROUP BY x.user_id
)
SELECT x.user_id, x.repo_id, x.repos_in_first_prs, p.language,
       CASE WHEN epoch_us(p.created_at) <= x.cutoff THEN ((x.cutoff - epoch_us(p.created_at)) // 86400000000)::BIGINT END AS repo_age_days,
       c.prs_before, CASE WHEN c.prs_before > 0 THEN c.merged::DOUBLE / c.prs_before END AS merged_before,
       CASE WHEN EXISTS (
           SELECT 1 FROM ranked e
           WHERE e.user_id = x.user_id AND e.t > x.cutoff AND e.t <= x.cutoff + 180 * 86400000000
       ) THEN 1 ELSE 0 END::INTEGER AS label
FROM third x JOIN counted c USING (user_id) LEFT JOIN repositories p ON p.repo_id = x.repo_id
WHERE x.cutoff + 180 * 86400000000 <= (SELECT max(t) FROM ev)
