-- The changes to unregistered names.
-- uses: collapse_batch
SELECT * FROM collapse_batch ANTI JOIN accounts USING (username)
