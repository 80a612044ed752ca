-- What each entry does to the registry.
-- uses: read_account_batches, valid_entries
WITH judged AS (
    SELECT *, username NOT IN (SELECT username FROM accounts)
              AND turn = min(turn) OVER (PARTITION BY username) AS adds
    FROM valid_entries
)
SELECT batch_id, entry_index, username, if(adds, 'added', 'updated') AS outcome,
       if(adds, NULL, 'Account already exists, status updated') AS reason
FROM judged
UNION ALL
SELECT batch_id, entry_index, username, 'rejected', verdict
FROM read_account_batches WHERE verdict NOT IN ('valid', 'refused')
