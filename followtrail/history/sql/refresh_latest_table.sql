-- The newest snapshots of the old and the new history together.
-- uses: ingest_snapshots, latest_per_account
SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM latest_per_account) THEN 'inserted'
               WHEN id IN (SELECT id FROM latest_per_account) THEN 'kept'
               ELSE 'replaced' END AS action
FROM ingest_snapshots WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC
) = 1
