-- Customers frozen at their third order, labelled by a repeat order within 180 days.
WITH ev AS (
    SELECT o_orderkey, o_custkey, o_orderstatus, o_orderpriority, epoch_us(o_orderdate) AS t FROM orders
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY t, o_orderkey) AS r
    FROM ev WHERE o_custkey IS NOT NULL AND t IS NOT NULL
), obs AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY o_custkey ORDER BY r)) // 86400000000 AS gap
    FROM ranked WHERE r <= 3
), feat AS (
    SELECT o_custkey, count(*)::BIGINT AS n_obs,
           avg(CASE WHEN o_orderstatus = 'F' THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_success,
           arg_max(o_orderpriority, r) FILTER (WHERE o_orderpriority IS NOT NULL) AS last_category,
           avg(gap)::DOUBLE AS avg_days_between,
           ((max(t) - min(t)) // 86400000000)::BIGINT AS days_to_reach_nth,
           max(t) AS cutoff
    FROM obs GROUP BY o_custkey HAVING count(*) = 3
)
SELECT o_custkey, n_obs, frac_success, last_category, avg_days_between, days_to_reach_nth,
       (CASE WHEN EXISTS (SELECT 1 FROM ranked e WHERE e.o_custkey = f.o_custkey
                          AND e.t > f.cutoff AND e.t <= f.cutoff + 180 * 86400000000)
             THEN 1 ELSE 0 END)::INTEGER AS label
FROM feat f
WHERE f.cutoff + 180 * 86400000000 <= (SELECT max(t) FROM ev)
