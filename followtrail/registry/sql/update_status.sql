-- The registered accounts with the status that the batches leave them.
-- uses: collapse_batch
SELECT id, a.username, CASE WHEN c.username IS NULL THEN a.status ELSE c.status END AS status,
       created_at
FROM accounts a LEFT JOIN collapse_batch c ON a.username = c.username
