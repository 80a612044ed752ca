-- What became of each account once the stream has ended.
-- uses: delete_accounts
SELECT id AS account_id, a.username, d.account_id IS NULL AS removed,
       coalesce(snapshots, 0) AS snapshots_left
FROM accounts a LEFT JOIN delete_accounts d ON d.account_id = a.id
