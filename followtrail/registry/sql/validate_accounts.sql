-- The refused batches and rejected entries.
-- uses: read_account_batches
SELECT DISTINCT batch_id, entry_index, received_at, username, status, verdict AS reason,
       if(verdict = 'refused', body, NULL) AS body
FROM read_account_batches JOIN account_batches USING (batch_id, received_at)
WHERE verdict <> 'valid'
