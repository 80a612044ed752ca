-- The changes to registered names.
-- uses: collapse_batch
SELECT * FROM collapse_batch SEMI JOIN accounts USING (username)
