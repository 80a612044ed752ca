-- The entries of the accepted batches.
-- uses: read_account_batches
SELECT * EXCLUDE (verdict) FROM read_account_batches WHERE verdict <> 'refused'
