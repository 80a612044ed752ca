-- The history after a run, without deleted accounts, and thinned before 8 April 2024.
-- uses: ingest_snapshots, delete_outcomes
SELECT * FROM ingest_snapshots ANTI JOIN delete_outcomes USING (account_id)
QUALIFY account_id IS NULL OR checked_at IS NULL OR checked_at >= TIMESTAMP '2024-04-08'
    OR row_number() OVER (
        PARTITION BY account_id, date_trunc('week', checked_at) ORDER BY checked_at DESC, id DESC
    ) = 1
