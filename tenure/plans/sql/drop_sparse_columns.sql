-- Percent missing of each column and whether it is over 95 percent (title and body exempt).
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
SELECT 'id' AS column_name, 100.0 * (count(*) - count(id)) / count(*) AS pct_missing, 100 * (count(*) - count(id)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'number' AS column_name, 100.0 * (count(*) - count(number)) / count(*) AS pct_missing, 100 * (count(*) - count(number)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'node_id' AS column_name, 100.0 * (count(*) - count(node_id)) / count(*) AS pct_missing, 100 * (count(*) - count(node_id)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'state' AS column_name, 100.0 * (count(*) - count(state)) / count(*) AS pct_missing, 100 * (count(*) - count(state)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'locked' AS column_name, 100.0 * (count(*) - count(locked)) / count(*) AS pct_missing, 100 * (count(*) - count(locked)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'title' AS column_name, 100.0 * (count(*) - count(title)) / count(*) AS pct_missing, FALSE AS dropped FROM flat
UNION ALL SELECT 'body' AS column_name, 100.0 * (count(*) - count(body)) / count(*) AS pct_missing, FALSE AS dropped FROM flat
UNION ALL SELECT 'user_login' AS column_name, 100.0 * (count(*) - count(user_login)) / count(*) AS pct_missing, 100 * (count(*) - count(user_login)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'user_id' AS column_name, 100.0 * (count(*) - count(user_id)) / count(*) AS pct_missing, 100 * (count(*) - count(user_id)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'user_type' AS column_name, 100.0 * (count(*) - count(user_type)) / count(*) AS pct_missing, 100 * (count(*) - count(user_type)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'user_site_admin' AS column_name, 100.0 * (count(*) - count(user_site_admin)) / count(*) AS pct_missing, 100 * (count(*) - count(user_site_admin)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'user_html_url' AS column_name, 100.0 * (count(*) - count(user_html_url)) / count(*) AS pct_missing, 100 * (count(*) - count(user_html_url)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'author_association' AS column_name, 100.0 * (count(*) - count(author_association)) / count(*) AS pct_missing, 100 * (count(*) - count(author_association)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'created_at' AS column_name, 100.0 * (count(*) - count(created_at)) / count(*) AS pct_missing, 100 * (count(*) - count(created_at)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'updated_at' AS column_name, 100.0 * (count(*) - count(updated_at)) / count(*) AS pct_missing, 100 * (count(*) - count(updated_at)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'closed_at' AS column_name, 100.0 * (count(*) - count(closed_at)) / count(*) AS pct_missing, 100 * (count(*) - count(closed_at)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'merged_at' AS column_name, 100.0 * (count(*) - count(merged_at)) / count(*) AS pct_missing, 100 * (count(*) - count(merged_at)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'draft' AS column_name, 100.0 * (count(*) - count(draft)) / count(*) AS pct_missing, 100 * (count(*) - count(draft)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'head_ref' AS column_name, 100.0 * (count(*) - count(head_ref)) / count(*) AS pct_missing, 100 * (count(*) - count(head_ref)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'head_sha' AS column_name, 100.0 * (count(*) - count(head_sha)) / count(*) AS pct_missing, 100 * (count(*) - count(head_sha)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'head_repo_id' AS column_name, 100.0 * (count(*) - count(head_repo_id)) / count(*) AS pct_missing, 100 * (count(*) - count(head_repo_id)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'base_ref' AS column_name, 100.0 * (count(*) - count(base_ref)) / count(*) AS pct_missing, 100 * (count(*) - count(base_ref)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'base_repo_id' AS column_name, 100.0 * (count(*) - count(base_repo_id)) / count(*) AS pct_missing, 100 * (count(*) - count(base_repo_id)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'labels' AS column_name, 100.0 * (count(*) - count(labels)) / count(*) AS pct_missing, 100 * (count(*) - count(labels)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'requested_reviewers' AS column_name, 100.0 * (count(*) - count(requested_reviewers)) / count(*) AS pct_missing, 100 * (count(*) - count(requested_reviewers)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'milestone_number' AS column_name, 100.0 * (count(*) - count(milestone_number)) / count(*) AS pct_missing, 100 * (count(*) - count(milestone_number)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'milestone_title' AS column_name, 100.0 * (count(*) - count(milestone_title)) / count(*) AS pct_missing, 100 * (count(*) - count(milestone_title)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'auto_merge' AS column_name, 100.0 * (count(*) - count(auto_merge)) / count(*) AS pct_missing, 100 * (count(*) - count(auto_merge)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'active_lock_reason' AS column_name, 100.0 * (count(*) - count(active_lock_reason)) / count(*) AS pct_missing, 100 * (count(*) - count(active_lock_reason)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'html_url' AS column_name, 100.0 * (count(*) - count(html_url)) / count(*) AS pct_missing, 100 * (count(*) - count(html_url)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'diff_url' AS column_name, 100.0 * (count(*) - count(diff_url)) / count(*) AS pct_missing, 100 * (count(*) - count(diff_url)) > 95 * count(*) AS dropped FROM flat
UNION ALL SELECT 'fetched_at' AS column_name, 100.0 * (count(*) - count(fetched_at)) / count(*) AS pct_missing, 100 * (count(*) - count(fetched_at)) > 95 * count(*) AS dropped FROM flat
