-- Per repository: responses, readable pages, errors, unreadable bodies, records and completeness.
WITH pg AS (
    SELECT *, status = 200 AND json_valid(payload) AND json_type(payload) = 'ARRAY' AS ok
    FROM pr_pages
), ids AS (
    SELECT repo_id, count(DISTINCT rid) AS distinct_records FROM (
        SELECT repo_id, unnest(from_json(payload, '["json"]')) ->> 'id' AS rid FROM pg WHERE ok
    ) WHERE rid IS NOT NULL GROUP BY repo_id
)
SELECT pg.repo_id, r.full_name,
       count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE ok)::BIGINT AS ok_pages,
       count(*) FILTER (WHERE status <> 200)::BIGINT AS error_responses,
       count(*) FILTER (WHERE status = 200 AND NOT ok)::BIGINT AS unreadable_pages,
       coalesce(sum(CASE WHEN ok THEN json_array_length(payload) ELSE 0 END), 0)::BIGINT AS records,
       coalesce(any_value(ids.distinct_records), 0)::BIGINT AS distinct_records,
       coalesce(bool_or(ok AND json_array_length(payload) = 0), FALSE) AS complete
FROM pg LEFT JOIN repositories r ON r.repo_id = pg.repo_id
LEFT JOIN ids ON ids.repo_id = pg.repo_id
GROUP BY pg.repo_id, r.full_name
