-- The history without the deleted accounts.
-- uses: delete_outcomes
SELECT * FROM profiles ANTI JOIN delete_outcomes USING (account_id)
