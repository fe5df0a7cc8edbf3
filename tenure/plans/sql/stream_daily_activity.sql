-- Distinct deliveries and authors per repository, UTC event day and action.
SELECT repo_id, (occurred_at AT TIME ZONE 'UTC')::DATE AS day, action,
       count(DISTINCT delivery_id)::BIGINT AS deliveries, count(DISTINCT author_id)::BIGINT AS authors
FROM pr_events GROUP BY 1, 2, 3
