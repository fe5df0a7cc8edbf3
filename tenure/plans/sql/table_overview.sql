-- Row count and, per column, type and non-null count of the flattened raw PR table.
WITH flat AS (
    SELECT id, number, node_id, state, locked, title, body,
           "user".login AS user_login, "user".id AS user_id, "user".type AS user_type,
           "user".site_admin AS user_site_admin, "user".html_url AS user_html_url,
           author_association, created_at, updated_at, closed_at, merged_at, draft,
           head.ref AS head_ref, head.sha AS head_sha, head.repo_id AS head_repo_id,
           base.ref AS base_ref, base.repo_id AS base_repo_id, labels, requested_reviewers,
           milestone.number AS milestone_number, milestone.title AS milestone_title,
           auto_merge, active_lock_reason, html_url, diff_url, fetched_at
    FROM pull_requests
)
SELECT * FROM (
    SELECT 1::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(id)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 2::INTEGER AS position, 'number' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(number)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 3::INTEGER AS position, 'node_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(node_id)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 4::INTEGER AS position, 'state' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(state)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 5::INTEGER AS position, 'locked' AS column_name, 'boolean' AS data_type, count(*)::BIGINT AS rows, count(locked)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 6::INTEGER AS position, 'title' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(title)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 7::INTEGER AS position, 'body' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(body)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 8::INTEGER AS position, 'user_login' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(user_login)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 9::INTEGER AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(user_id)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 10::INTEGER AS position, 'user_type' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(user_type)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 11::INTEGER AS position, 'user_site_admin' AS column_name, 'boolean' AS data_type, count(*)::BIGINT AS rows, count(user_site_admin)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 12::INTEGER AS position, 'user_html_url' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(user_html_url)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 13::INTEGER AS position, 'author_association' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(author_association)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 14::INTEGER AS position, 'created_at' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(created_at)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 15::INTEGER AS position, 'updated_at' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(updated_at)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 16::INTEGER AS position, 'closed_at' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(closed_at)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 17::INTEGER AS position, 'merged_at' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(merged_at)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 18::INTEGER AS position, 'draft' AS column_name, 'boolean' AS data_type, count(*)::BIGINT AS rows, count(draft)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 19::INTEGER AS position, 'head_ref' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(head_ref)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 20::INTEGER AS position, 'head_sha' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(head_sha)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 21::INTEGER AS position, 'head_repo_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(head_repo_id)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 22::INTEGER AS position, 'base_ref' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(base_ref)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 23::INTEGER AS position, 'base_repo_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(base_repo_id)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 24::INTEGER AS position, 'labels' AS column_name, 'array<string>' AS data_type, count(*)::BIGINT AS rows, count(labels)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 25::INTEGER AS position, 'requested_reviewers' AS column_name, 'array<string>' AS data_type, count(*)::BIGINT AS rows, count(requested_reviewers)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 26::INTEGER AS position, 'milestone_number' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS rows, count(milestone_number)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 27::INTEGER AS position, 'milestone_title' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(milestone_title)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 28::INTEGER AS position, 'auto_merge' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(auto_merge)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 29::INTEGER AS position, 'active_lock_reason' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(active_lock_reason)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 30::INTEGER AS position, 'html_url' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(html_url)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 31::INTEGER AS position, 'diff_url' AS column_name, 'string' AS data_type, count(*)::BIGINT AS rows, count(diff_url)::BIGINT AS non_null FROM flat
    UNION ALL SELECT 32::INTEGER AS position, 'fetched_at' AS column_name, 'timestamp' AS data_type, count(*)::BIGINT AS rows, count(fetched_at)::BIGINT AS non_null FROM flat
)
