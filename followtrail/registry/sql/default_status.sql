-- The entries by the status they ask for.
-- uses: read_account_batch
SELECT status, count(*) AS entries FROM read_account_batch GROUP BY status
