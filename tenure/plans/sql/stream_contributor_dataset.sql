-- Contributor dataset from webhook deliveries: PR time is its first opened event.
WITH d AS (
    SELECT delivery_id, any_value(action) AS action, any_value(pull_id) AS pull_id, any_value(author_id) AS author_id,
           any_value(author_association) AS author_association, any_value(merged) AS merged,
           any_value(occurred_at) AS occurred_at, min(received_at) AS received_at
    FROM pr_events GROUP BY delivery_id
), first_open AS (
    SELECT pull_id, occurred_at AS opened_at, author_association FROM d WHERE action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY occurred_at, received_at, delivery_id) = 1
), prs AS (
    SELECT d.pull_id AS id, max(d.author_id) AS user_id,
           bool_or(d.action = 'closed' AND coalesce(d.merged, FALSE)) AS merged,
           any_value(f.author_association) AS author_association, epoch_us(any_value(f.opened_at)) AS t
    FROM d LEFT JOIN first_open f ON f.pull_id = d.pull_id GROUP BY d.pull_id
), ev AS (SELECT * FROM prs WHERE t IS NOT NULL),
bounds AS (SELECT epoch_us(max(occurred_at)) AS horizon FROM pr_events),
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
SELECT f.user_id AS author_id, f.n_obs_prs, f.frac_merged, f.author_association, f.avg_days_between_prs,
       f.days_to_reach_Nth_pr,
       CASE WHEN EXISTS (
           SELECT 1 FROM ranked e
           WHERE e.user_id = f.user_id AND e.t > f.cutoff AND e.t <= f.cutoff + 180 * 86400000000
       ) THEN 1 ELSE 0 END::INTEGER AS label
FROM feat f, bounds
WHERE f.cutoff + 180 * 86400000000 <= bounds.horizon
