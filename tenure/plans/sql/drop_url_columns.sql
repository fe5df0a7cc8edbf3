-- Which columns of the flattened raw PR table are link columns (name contains 'url').
SELECT 'id' AS column_name, FALSE AS dropped
UNION ALL SELECT 'number' AS column_name, FALSE AS dropped
UNION ALL SELECT 'node_id' AS column_name, FALSE AS dropped
UNION ALL SELECT 'state' AS column_name, FALSE AS dropped
UNION ALL SELECT 'locked' AS column_name, FALSE AS dropped
UNION ALL SELECT 'title' AS column_name, FALSE AS dropped
UNION ALL SELECT 'body' AS column_name, FALSE AS dropped
UNION ALL SELECT 'user_login' AS column_name, FALSE AS dropped
UNION ALL SELECT 'user_id' AS column_name, FALSE AS dropped
UNION ALL SELECT 'user_type' AS column_name, FALSE AS dropped
UNION ALL SELECT 'user_site_admin' AS column_name, FALSE AS dropped
UNION ALL SELECT 'user_html_url' AS column_name, TRUE AS dropped
UNION ALL SELECT 'author_association' AS column_name, FALSE AS dropped
UNION ALL SELECT 'created_at' AS column_name, FALSE AS dropped
UNION ALL SELECT 'updated_at' AS column_name, FALSE AS dropped
UNION ALL SELECT 'closed_at' AS column_name, FALSE AS dropped
UNION ALL SELECT 'merged_at' AS column_name, FALSE AS dropped
UNION ALL SELECT 'draft' AS column_name, FALSE AS dropped
UNION ALL SELECT 'head_ref' AS column_name, FALSE AS dropped
UNION ALL SELECT 'head_sha' AS column_name, FALSE AS dropped
UNION ALL SELECT 'head_repo_id' AS column_name, FALSE AS dropped
UNION ALL SELECT 'base_ref' AS column_name, FALSE AS dropped
UNION ALL SELECT 'base_repo_id' AS column_name, FALSE AS dropped
UNION ALL SELECT 'labels' AS column_name, FALSE AS dropped
UNION ALL SELECT 'requested_reviewers' AS column_name, FALSE AS dropped
UNION ALL SELECT 'milestone_number' AS column_name, FALSE AS dropped
UNION ALL SELECT 'milestone_title' AS column_name, FALSE AS dropped
UNION ALL SELECT 'auto_merge' AS column_name, FALSE AS dropped
UNION ALL SELECT 'active_lock_reason' AS column_name, FALSE AS dropped
UNION ALL SELECT 'html_url' AS column_name, TRUE AS dropped
UNION ALL SELECT 'diff_url' AS column_name, TRUE AS dropped
UNION ALL SELECT 'fetched_at' AS column_name, FALSE AS dropped
