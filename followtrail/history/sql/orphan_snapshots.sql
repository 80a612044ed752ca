-- The snapshots of unknown accounts.
SELECT id, account_id, follower_count, checked_at FROM profiles
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts)
