-- The registry.
SELECT id, username, status, created_at FROM accounts
