-- Freeze time, outcome window end and censoring flag of each eligible author.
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
), cut AS (
    SELECT user_id, max(ts) FILTER (WHERE pr_rank = 3) AS cutoff
    FROM ranked WHERE n_prs >= 3 GROUP BY user_id
), cut2 AS (
    SELECT user_id, cutoff, to_timestamp((epoch_us(cutoff) + 180 * 86400000000) / 1000000.0) AS outcome_end,
           epoch_us(cutoff) + 180 * 86400000000 > (SELECT max(epoch_us(ts)) FROM ev) AS censored
    FROM cut
)
SELECT user_id, cutoff, outcome_end, censored FROM cut2
