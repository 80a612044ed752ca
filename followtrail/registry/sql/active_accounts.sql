-- The tracked accounts.
SELECT id AS account_id, username FROM accounts WHERE status = 'active'
