SELECT DISTINCT ON (id) * EXCLUDE (change_id, received_at), change_id
FROM sales_feed
WHERE id IS NOT NULL
ORDER BY change_id DESC
