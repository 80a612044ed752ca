-- One account per name, with the snapshots of all that held it.
WITH merged AS (
    SELECT min(a.id) AS id, count(DISTINCT a.id) - 1 AS merged_accounts, count(p.id) AS snapshots
    FROM accounts a LEFT JOIN profiles p ON p.account_id = a.id GROUP BY username
)
SELECT id, username, status, created_at, merged_accounts, snapshots
FROM accounts JOIN merged USING (id)
