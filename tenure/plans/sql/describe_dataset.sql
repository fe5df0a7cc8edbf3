-- Count, mean, sample std, min, interpolated quartiles and max of each numeric dataset column.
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
SELECT 'user_id' AS column_name, count(user_id)::BIGINT AS count, avg(user_id)::DOUBLE AS mean,
       CASE WHEN count(user_id) >= 2 THEN stddev_samp(user_id) END::DOUBLE AS std, min(user_id)::DOUBLE AS min,
       quantile_cont(user_id, 0.25)::DOUBLE AS q25, quantile_cont(user_id, 0.5)::DOUBLE AS q50,
       quantile_cont(user_id, 0.75)::DOUBLE AS q75, max(user_id)::DOUBLE AS max FROM ds
UNION ALL
SELECT 'n_obs_prs' AS column_name, count(n_obs_prs)::BIGINT AS count, avg(n_obs_prs)::DOUBLE AS mean,
       CASE WHEN count(n_obs_prs) >= 2 THEN stddev_samp(n_obs_prs) END::DOUBLE AS std, min(n_obs_prs)::DOUBLE AS min,
       quantile_cont(n_obs_prs, 0.25)::DOUBLE AS q25, quantile_cont(n_obs_prs, 0.5)::DOUBLE AS q50,
       quantile_cont(n_obs_prs, 0.75)::DOUBLE AS q75, max(n_obs_prs)::DOUBLE AS max FROM ds
UNION ALL
SELECT 'frac_merged' AS column_name, count(frac_merged)::BIGINT AS count, avg(frac_merged)::DOUBLE AS mean,
       CASE WHEN count(frac_merged) >= 2 THEN stddev_samp(frac_merged) END::DOUBLE AS std, min(frac_merged)::DOUBLE AS min,
       quantile_cont(frac_merged, 0.25)::DOUBLE AS q25, quantile_cont(frac_merged, 0.5)::DOUBLE AS q50,
       quantile_cont(frac_merged, 0.75)::DOUBLE AS q75, max(frac_merged)::DOUBLE AS max FROM ds
UNION ALL
SELECT 'avg_days_between_prs' AS column_name, count(avg_days_between_prs)::BIGINT AS count, avg(avg_days_between_prs)::DOUBLE AS mean,
       CASE WHEN count(avg_days_between_prs) >= 2 THEN stddev_samp(avg_days_between_prs) END::DOUBLE AS std, min(avg_days_between_prs)::DOUBLE AS min,
       quantile_cont(avg_days_between_prs, 0.25)::DOUBLE AS q25, quantile_cont(avg_days_between_prs, 0.5)::DOUBLE AS q50,
       quantile_cont(avg_days_between_prs, 0.75)::DOUBLE AS q75, max(avg_days_between_prs)::DOUBLE AS max FROM ds
UNION ALL
SELECT 'days_to_reach_Nth_pr' AS column_name, count(days_to_reach_Nth_pr)::BIGINT AS count, avg(days_to_reach_Nth_pr)::DOUBLE AS mean,
       CASE WHEN count(days_to_reach_Nth_pr) >= 2 THEN stddev_samp(days_to_reach_Nth_pr) END::DOUBLE AS std, min(days_to_reach_Nth_pr)::DOUBLE AS min,
       quantile_cont(days_to_reach_Nth_pr, 0.25)::DOUBLE AS q25, quantile_cont(days_to_reach_Nth_pr, 0.5)::DOUBLE AS q50,
       quantile_cont(days_to_reach_Nth_pr, 0.75)::DOUBLE AS q75, max(days_to_reach_Nth_pr)::DOUBLE AS max FROM ds
UNION ALL
SELECT 'label' AS column_name, count(label)::BIGINT AS count, avg(label)::DOUBLE AS mean,
       CASE WHEN count(label) >= 2 THEN stddev_samp(label) END::DOUBLE AS std, min(label)::DOUBLE AS min,
       quantile_cont(label, 0.25)::DOUBLE AS q25, quantile_cont(label, 0.5)::DOUBLE AS q50,
       quantile_cont(label, 0.75)::DOUBLE AS q75, max(label)::DOUBLE AS max FROM ds
