-- Contributors reaching their k-th PR (k = 1..10) and those whose 180-day outcome after it is observable.
WITH latest AS (
    SELECT * FROM pull_requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), ev AS (
    SELECT id, "user".id AS user_id,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)')
                THEN epoch_us(try_cast(created_at AS TIMESTAMPTZ)) END AS t
    FROM latest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, id) AS k
    FROM ev WHERE user_id IS NOT NULL AND t IS NOT NULL
)
SELECT k::INTEGER AS k, count(*)::BIGINT AS contributors,
       count(*) FILTER (WHERE t + 180 * 86400000000 <= (SELECT max(t) FROM ev))::BIGINT AS observable
FROM ranked WHERE k <= 10 GROUP BY k
