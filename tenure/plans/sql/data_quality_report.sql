-- Counts of copies, stale snapshots, null authors, bad times, missing text and open PRs.
WITH latest AS (SELECT id, max(fetched_at) AS m FROM pull_requests GROUP BY id)
SELECT count(*)::BIGINT AS rows,
       (SELECT count(DISTINCT id) FROM pull_requests)::BIGINT AS distinct_ids,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, fetched_at FROM pull_requests)))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE p.fetched_at < l.m)::BIGINT AS stale_rows,
       count(*) FILTER (WHERE p."user" IS NULL)::BIGINT AS null_user,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(p.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)') THEN try_cast(p.created_at AS TIMESTAMPTZ) END) IS NULL)::BIGINT AS bad_created_at,
       count(*) FILTER (WHERE p.title IS NULL)::BIGINT AS null_title,
       count(*) FILTER (WHERE p.body IS NULL)::BIGINT AS null_body,
       count(*) FILTER (WHERE p.state = 'open')::BIGINT AS open_rows
FROM pull_requests p JOIN latest l ON p.id = l.id
