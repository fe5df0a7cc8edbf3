-- The flattened PR records as they must come back from CSV, labels as JSON text.
SELECT id, title, body, "user".login AS user_login, created_at, to_json(labels)::VARCHAR AS labels, fetched_at
FROM pull_requests
