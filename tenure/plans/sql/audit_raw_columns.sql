-- Per column of the flattened raw PR table: type, missing, percent missing (half-even), distinct count.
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
), stats AS (
    SELECT 'id' AS column_name, 'bigint' AS data_type, (count(*) - count(id))::BIGINT AS missing, count(*) AS n, count(DISTINCT id)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'number' AS column_name, 'bigint' AS data_type, (count(*) - count(number))::BIGINT AS missing, count(*) AS n, count(DISTINCT number)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'node_id' AS column_name, 'string' AS data_type, (count(*) - count(node_id))::BIGINT AS missing, count(*) AS n, count(DISTINCT node_id)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'state' AS column_name, 'string' AS data_type, (count(*) - count(state))::BIGINT AS missing, count(*) AS n, count(DISTINCT state)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'locked' AS column_name, 'boolean' AS data_type, (count(*) - count(locked))::BIGINT AS missing, count(*) AS n, count(DISTINCT locked)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'title' AS column_name, 'string' AS data_type, (count(*) - count(title))::BIGINT AS missing, count(*) AS n, count(DISTINCT title)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'body' AS column_name, 'string' AS data_type, (count(*) - count(body))::BIGINT AS missing, count(*) AS n, count(DISTINCT body)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'user_login' AS column_name, 'string' AS data_type, (count(*) - count(user_login))::BIGINT AS missing, count(*) AS n, count(DISTINCT user_login)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'user_id' AS column_name, 'bigint' AS data_type, (count(*) - count(user_id))::BIGINT AS missing, count(*) AS n, count(DISTINCT user_id)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'user_type' AS column_name, 'string' AS data_type, (count(*) - count(user_type))::BIGINT AS missing, count(*) AS n, count(DISTINCT user_type)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'user_site_admin' AS column_name, 'boolean' AS data_type, (count(*) - count(user_site_admin))::BIGINT AS missing, count(*) AS n, count(DISTINCT user_site_admin)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'user_html_url' AS column_name, 'string' AS data_type, (count(*) - count(user_html_url))::BIGINT AS missing, count(*) AS n, count(DISTINCT user_html_url)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'author_association' AS column_name, 'string' AS data_type, (count(*) - count(author_association))::BIGINT AS missing, count(*) AS n, count(DISTINCT author_association)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'created_at' AS column_name, 'string' AS data_type, (count(*) - count(created_at))::BIGINT AS missing, count(*) AS n, count(DISTINCT created_at)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'updated_at' AS column_name, 'string' AS data_type, (count(*) - count(updated_at))::BIGINT AS missing, count(*) AS n, count(DISTINCT updated_at)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'closed_at' AS column_name, 'string' AS data_type, (count(*) - count(closed_at))::BIGINT AS missing, count(*) AS n, count(DISTINCT closed_at)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'merged_at' AS column_name, 'string' AS data_type, (count(*) - count(merged_at))::BIGINT AS missing, count(*) AS n, count(DISTINCT merged_at)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'draft' AS column_name, 'boolean' AS data_type, (count(*) - count(draft))::BIGINT AS missing, count(*) AS n, count(DISTINCT draft)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'head_ref' AS column_name, 'string' AS data_type, (count(*) - count(head_ref))::BIGINT AS missing, count(*) AS n, count(DISTINCT head_ref)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'head_sha' AS column_name, 'string' AS data_type, (count(*) - count(head_sha))::BIGINT AS missing, count(*) AS n, count(DISTINCT head_sha)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'head_repo_id' AS column_name, 'bigint' AS data_type, (count(*) - count(head_repo_id))::BIGINT AS missing, count(*) AS n, count(DISTINCT head_repo_id)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'base_ref' AS column_name, 'string' AS data_type, (count(*) - count(base_ref))::BIGINT AS missing, count(*) AS n, count(DISTINCT base_ref)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'base_repo_id' AS column_name, 'bigint' AS data_type, (count(*) - count(base_repo_id))::BIGINT AS missing, count(*) AS n, count(DISTINCT base_repo_id)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'labels' AS column_name, 'array<string>' AS data_type, (count(*) - count(labels))::BIGINT AS missing, count(*) AS n, count(DISTINCT to_json(labels))::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'requested_reviewers' AS column_name, 'array<string>' AS data_type, (count(*) - count(requested_reviewers))::BIGINT AS missing, count(*) AS n, count(DISTINCT to_json(requested_reviewers))::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'milestone_number' AS column_name, 'bigint' AS data_type, (count(*) - count(milestone_number))::BIGINT AS missing, count(*) AS n, count(DISTINCT milestone_number)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'milestone_title' AS column_name, 'string' AS data_type, (count(*) - count(milestone_title))::BIGINT AS missing, count(*) AS n, count(DISTINCT milestone_title)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'auto_merge' AS column_name, 'string' AS data_type, (count(*) - count(auto_merge))::BIGINT AS missing, count(*) AS n, count(DISTINCT auto_merge)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'active_lock_reason' AS column_name, 'string' AS data_type, (count(*) - count(active_lock_reason))::BIGINT AS missing, count(*) AS n, count(DISTINCT active_lock_reason)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'html_url' AS column_name, 'string' AS data_type, (count(*) - count(html_url))::BIGINT AS missing, count(*) AS n, count(DISTINCT html_url)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'diff_url' AS column_name, 'string' AS data_type, (count(*) - count(diff_url))::BIGINT AS missing, count(*) AS n, count(DISTINCT diff_url)::BIGINT AS distinct_values FROM flat
    UNION ALL SELECT 'fetched_at' AS column_name, 'timestamp' AS data_type, (count(*) - count(fetched_at))::BIGINT AS missing, count(*) AS n, count(DISTINCT fetched_at)::BIGINT AS distinct_values FROM flat
)
SELECT column_name, data_type, missing, round_even(100.0 * missing / n * 100, 0) / 100 AS pct_missing, distinct_values FROM stats
