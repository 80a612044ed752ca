-- The accounts that the batches insert.
-- uses: collapse_batch
SELECT (SELECT coalesce(max(id), 0) FROM accounts)
           + row_number() OVER (ORDER BY received_at, batch_id, entry_index) AS id,
       username, status, received_at AS created_at
FROM collapse_batch ANTI JOIN accounts USING (username)
