-- Distance between each monthly cohort's features and those of all contributors with a known outcome.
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
), feats AS (
    SELECT user_id, avg(CASE WHEN merged THEN 1.0 ELSE 0.0 END)::DOUBLE AS frac_merged,
           arg_max(author_association, pr_rank) FILTER (WHERE author_association IS NOT NULL) AS author_association,
           avg(gap)::DOUBLE AS avg_days_between_prs,
           ((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000)::DOUBLE AS days_to_reach_Nth_pr,
           date_trunc('month', max(ts) AT TIME ZONE 'UTC')::DATE AS cohort_month,
           epoch_us(max(ts)) + 180 * 86400000000 > (SELECT max(epoch_us(ts)) FROM ev) AS censored
    FROM obs GROUP BY user_id
), long AS (
    SELECT cohort_month, censored, 'frac_merged' AS feature, frac_merged AS value FROM feats
    UNION ALL SELECT cohort_month, censored, 'avg_days_between_prs', avg_days_between_prs FROM feats
    UNION ALL SELECT cohort_month, censored, 'days_to_reach_Nth_pr', days_to_reach_Nth_pr FROM feats
), points AS (SELECT DISTINCT feature, value FROM long),
cohorts AS (
    SELECT cohort_month, feature, p.value, avg((l.value <= p.value)::INT) AS part
    FROM long l JOIN points p USING (feature) GROUP BY ALL
), training AS (
    SELECT feature, p.value, avg((l.value <= p.value)::INT) AS part
    FROM long l JOIN points p USING (feature) WHERE NOT censored GROUP BY ALL
), numeric_distance AS (
    SELECT cohort_month, feature, max(abs(c.part - t.part)) AS distance
    FROM cohorts c LEFT JOIN training t USING (feature, value) GROUP BY ALL
), categories AS (SELECT DISTINCT author_association AS category FROM feats),
months AS (SELECT cohort_month, count(*) AS contributors, count(*) FILTER (WHERE censored) AS open FROM feats GROUP BY ALL),
category_distance AS (
    SELECT cohort_month, sum(abs(
        (SELECT avg((f.author_association IS NOT DISTINCT FROM category)::INT) FROM feats f WHERE f.cohort_month = m.cohort_month)
        - (SELECT avg((f.author_association IS NOT DISTINCT FROM category)::INT) FROM feats f WHERE NOT censored))) / 2 AS distance
    FROM months m CROSS JOIN categories GROUP BY ALL
)
SELECT cohort_month, feature, contributors, open, mean, training_mean, distance
FROM months JOIN numeric_distance USING (cohort_month)
JOIN (SELECT cohort_month, feature, avg(value) AS mean FROM long GROUP BY ALL) USING (cohort_month, feature)
LEFT JOIN (SELECT feature, avg(value) AS training_mean FROM long WHERE NOT censored GROUP BY ALL) USING (feature)
UNION ALL
SELECT cohort_month, 'author_association', contributors, open, NULL, NULL, distance
FROM months JOIN category_distance USING (cohort_month)
