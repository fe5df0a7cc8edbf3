-- Users frozen at their third product event, labelled by another event within 12 hours.
WITH ev AS (
    SELECT event_id, user_id, event_type, value, props, epoch_us(ts) AS t FROM events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY t, event_id NULLS LAST, event_type NULLS LAST,
                                          value NULLS LAST, props NULLS LAST) AS r
    FROM ev WHERE user_id IS NOT NULL AND t IS NOT NULL
), obs AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY user_id ORDER BY r)) // 86400000000 AS gap
    FROM ranked WHERE r <= 3
), feat AS (
    SELECT user_id, count(*)::BIGINT AS n_obs,
           avg(CASE WHEN event_type = 'purchase' THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_success,
           arg_max(event_type, r) FILTER (WHERE event_type IS NOT NULL) AS last_category,
           avg(gap)::DOUBLE AS avg_days_between,
           ((max(t) - min(t)) // 86400000000)::BIGINT AS days_to_reach_nth,
           max(t) AS cutoff
    FROM obs GROUP BY user_id HAVING count(*) = 3
)
SELECT user_id, n_obs, frac_success, last_category, avg_days_between, days_to_reach_nth,
       (CASE WHEN EXISTS (SELECT 1 FROM ranked e WHERE e.user_id = f.user_id
                          AND e.t > f.cutoff AND e.t <= f.cutoff + 12 * 3600000000)
             THEN 1 ELSE 0 END)::INTEGER AS label
FROM feat f
WHERE f.cutoff + 12 * 3600000000 <= (SELECT max(t) FROM ev)
