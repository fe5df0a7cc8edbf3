-- Which columns of the flattened raw PR table are null in every row.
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
SELECT 'id' AS column_name, count(id) = 0 AS dropped FROM flat
UNION ALL SELECT 'number' AS column_name, count(number) = 0 AS dropped FROM flat
UNION ALL SELECT 'node_id' AS column_name, count(node_id) = 0 AS dropped FROM flat
UNION ALL SELECT 'state' AS column_name, count(state) = 0 AS dropped FROM flat
UNION ALL SELECT 'locked' AS column_name, count(locked) = 0 AS dropped FROM flat
UNION ALL SELECT 'title' AS column_name, count(title) = 0 AS dropped FROM flat
UNION ALL SELECT 'body' AS column_name, count(body) = 0 AS dropped FROM flat
UNION ALL SELECT 'user_login' AS column_name, count(user_login) = 0 AS dropped FROM flat
UNION ALL SELECT 'user_id' AS column_name, count(user_id) = 0 AS dropped FROM flat
UNION ALL SELECT 'user_type' AS column_name, count(user_type) = 0 AS dropped FROM flat
UNION ALL SELECT 'user_site_admin' AS column_name, count(user_site_admin) = 0 AS dropped FROM flat
UNION ALL SELECT 'user_html_url' AS column_name, count(user_html_url) = 0 AS dropped FROM flat
UNION ALL SELECT 'author_association' AS column_name, count(author_association) = 0 AS dropped FROM flat
UNION ALL SELECT 'created_at' AS column_name, count(created_at) = 0 AS dropped FROM flat
UNION ALL SELECT 'updated_at' AS column_name, count(updated_at) = 0 AS dropped FROM flat
UNION ALL SELECT 'closed_at' AS column_name, count(closed_at) = 0 AS dropped FROM flat
UNION ALL SELECT 'merged_at' AS column_name, count(merged_at) = 0 AS dropped FROM flat
UNION ALL SELECT 'draft' AS column_name, count(draft) = 0 AS dropped FROM flat
UNION ALL SELECT 'head_ref' AS column_name, count(head_ref) = 0 AS dropped FROM flat
UNION ALL SELECT 'head_sha' AS column_name, count(head_sha) = 0 AS dropped FROM flat
UNION ALL SELECT 'head_repo_id' AS column_name, count(head_repo_id) = 0 AS dropped FROM flat
UNION ALL SELECT 'base_ref' AS column_name, count(base_ref) = 0 AS dropped FROM flat
UNION ALL SELECT 'base_repo_id' AS column_name, count(base_repo_id) = 0 AS dropped FROM flat
UNION ALL SELECT 'labels' AS column_name, count(labels) = 0 AS dropped FROM flat
UNION ALL SELECT 'requested_reviewers' AS column_name, count(requested_reviewers) = 0 AS dropped FROM flat
UNION ALL SELECT 'milestone_number' AS column_name, count(milestone_number) = 0 AS dropped FROM flat
UNION ALL SELECT 'milestone_title' AS column_name, count(milestone_title) = 0 AS dropped FROM flat
UNION ALL SELECT 'auto_merge' AS column_name, count(auto_merge) = 0 AS dropped FROM flat
UNION ALL SELECT 'active_lock_reason' AS column_name, count(active_lock_reason) = 0 AS dropped FROM flat
UNION ALL SELECT 'html_url' AS column_name, count(html_url) = 0 AS dropped FROM flat
UNION ALL SELECT 'diff_url' AS column_name, count(diff_url) = 0 AS dropped FROM flat
UNION ALL SELECT 'fetched_at' AS column_name, count(fetched_at) = 0 AS dropped FROM flat
