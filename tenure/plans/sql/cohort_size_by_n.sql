-- Dataset size and class counts for each candidate freeze point N.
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
), ns AS (SELECT unnest([2, 3, 4, 5, 10]) AS n),
cut AS (
    SELECT ns.n, r.user_id, max(r.ts) FILTER (WHERE r.pr_rank = ns.n) AS cutoff
    FROM ranked r JOIN ns ON r.n_prs >= ns.n GROUP BY ns.n, r.user_id
), kept AS (
    SELECT * FROM cut
    WHERE epoch_us(cutoff) + 180 * 86400000000 <= (SELECT max(epoch_us(ts)) FROM ev)
), lab AS (
    SELECT k.n, k.user_id,
           EXISTS (SELECT 1 FROM ranked r WHERE r.user_id = k.user_id AND r.ts > k.cutoff
                   AND epoch_us(r.ts) <= epoch_us(k.cutoff) + 180 * 86400000000) AS returned
    FROM kept k
)
SELECT ns.n::INTEGER AS n, count(lab.user_id)::BIGINT AS rows,
       count(*) FILTER (WHERE lab.returned)::BIGINT AS positives,
       count(*) FILTER (WHERE NOT lab.returned)::BIGINT AS negatives,
       least(count(*) FILTER (WHERE lab.returned), count(*) FILTER (WHERE NOT lab.returned))::BIGINT AS minority
FROM ns LEFT JOIN lab ON lab.n = ns.n GROUP BY ns.n
