-- The names held by several accounts.
SELECT username, count(*) AS n, count(*) FILTER (status = 'active') AS n_active,
       min(id) AS first_id, max(id) AS last_id
FROM accounts GROUP BY username HAVING count(*) > 1
