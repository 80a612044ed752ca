-- The registry with the inserted accounts.
-- uses: assign_ids
SELECT * FROM accounts UNION ALL SELECT * FROM assign_ids
