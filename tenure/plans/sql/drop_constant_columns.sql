-- Which columns hold exactly one distinct value, null counted as a value.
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
SELECT 'id' AS column_name, (count(id) = 0 OR (count(id) = count(*) AND min(id::VARCHAR) = max(id::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'number' AS column_name, (count(number) = 0 OR (count(number) = count(*) AND min(number::VARCHAR) = max(number::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'node_id' AS column_name, (count(node_id) = 0 OR (count(node_id) = count(*) AND min(node_id::VARCHAR) = max(node_id::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'state' AS column_name, (count(state) = 0 OR (count(state) = count(*) AND min(state::VARCHAR) = max(state::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'locked' AS column_name, (count(locked) = 0 OR (count(locked) = count(*) AND min(locked::VARCHAR) = max(locked::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'title' AS column_name, (count(title) = 0 OR (count(title) = count(*) AND min(title::VARCHAR) = max(title::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'body' AS column_name, (count(body) = 0 OR (count(body) = count(*) AND min(body::VARCHAR) = max(body::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'user_login' AS column_name, (count(user_login) = 0 OR (count(user_login) = count(*) AND min(user_login::VARCHAR) = max(user_login::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'user_id' AS column_name, (count(user_id) = 0 OR (count(user_id) = count(*) AND min(user_id::VARCHAR) = max(user_id::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'user_type' AS column_name, (count(user_type) = 0 OR (count(user_type) = count(*) AND min(user_type::VARCHAR) = max(user_type::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'user_site_admin' AS column_name, (count(user_site_admin) = 0 OR (count(user_site_admin) = count(*) AND min(user_site_admin::VARCHAR) = max(user_site_admin::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'user_html_url' AS column_name, (count(user_html_url) = 0 OR (count(user_html_url) = count(*) AND min(user_html_url::VARCHAR) = max(user_html_url::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'author_association' AS column_name, (count(author_association) = 0 OR (count(author_association) = count(*) AND min(author_association::VARCHAR) = max(author_association::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'created_at' AS column_name, (count(created_at) = 0 OR (count(created_at) = count(*) AND min(created_at::VARCHAR) = max(created_at::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'updated_at' AS column_name, (count(updated_at) = 0 OR (count(updated_at) = count(*) AND min(updated_at::VARCHAR) = max(updated_at::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'closed_at' AS column_name, (count(closed_at) = 0 OR (count(closed_at) = count(*) AND min(closed_at::VARCHAR) = max(closed_at::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'merged_at' AS column_name, (count(merged_at) = 0 OR (count(merged_at) = count(*) AND min(merged_at::VARCHAR) = max(merged_at::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'draft' AS column_name, (count(draft) = 0 OR (count(draft) = count(*) AND min(draft::VARCHAR) = max(draft::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'head_ref' AS column_name, (count(head_ref) = 0 OR (count(head_ref) = count(*) AND min(head_ref::VARCHAR) = max(head_ref::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'head_sha' AS column_name, (count(head_sha) = 0 OR (count(head_sha) = count(*) AND min(head_sha::VARCHAR) = max(head_sha::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'head_repo_id' AS column_name, (count(head_repo_id) = 0 OR (count(head_repo_id) = count(*) AND min(head_repo_id::VARCHAR) = max(head_repo_id::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'base_ref' AS column_name, (count(base_ref) = 0 OR (count(base_ref) = count(*) AND min(base_ref::VARCHAR) = max(base_ref::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'base_repo_id' AS column_name, (count(base_repo_id) = 0 OR (count(base_repo_id) = count(*) AND min(base_repo_id::VARCHAR) = max(base_repo_id::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'labels' AS column_name, (count(labels) = 0 OR (count(labels) = count(*) AND min(to_json(labels)) = max(to_json(labels)))) AS dropped FROM flat
UNION ALL SELECT 'requested_reviewers' AS column_name, (count(requested_reviewers) = 0 OR (count(requested_reviewers) = count(*) AND min(to_json(requested_reviewers)) = max(to_json(requested_reviewers)))) AS dropped FROM flat
UNION ALL SELECT 'milestone_number' AS column_name, (count(milestone_number) = 0 OR (count(milestone_number) = count(*) AND min(milestone_number::VARCHAR) = max(milestone_number::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'milestone_title' AS column_name, (count(milestone_title) = 0 OR (count(milestone_title) = count(*) AND min(milestone_title::VARCHAR) = max(milestone_title::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'auto_merge' AS column_name, (count(auto_merge) = 0 OR (count(auto_merge) = count(*) AND min(auto_merge::VARCHAR) = max(auto_merge::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'active_lock_reason' AS column_name, (count(active_lock_reason) = 0 OR (count(active_lock_reason) = count(*) AND min(active_lock_reason::VARCHAR) = max(active_lock_reason::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'html_url' AS column_name, (count(html_url) = 0 OR (count(html_url) = count(*) AND min(html_url::VARCHAR) = max(html_url::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'diff_url' AS column_name, (count(diff_url) = 0 OR (count(diff_url) = count(*) AND min(diff_url::VARCHAR) = max(diff_url::VARCHAR))) AS dropped FROM flat
UNION ALL SELECT 'fetched_at' AS column_name, (count(fetched_at) = 0 OR (count(fetched_at) = count(*) AND min(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f')) = max(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f')))) AS dropped FROM flat
