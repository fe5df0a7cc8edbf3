-- One row per delivery: values of its earliest received row and the number of rows received.
SELECT delivery_id, arg_min(action, received_at) AS action, arg_min(pull_id, received_at) AS pull_id,
       arg_min(author_id, received_at) AS author_id, arg_min(occurred_at, received_at) AS occurred_at,
       min(received_at) AS received_at, count(*)::BIGINT AS copies
FROM pr_events GROUP BY delivery_id
