-- The entries that take effect, numbered in the order in which they do.
-- uses: read_account_batches
SELECT *, row_number() OVER (ORDER BY received_at, batch_id, entry_index) AS turn
FROM read_account_batches WHERE verdict = 'valid'
