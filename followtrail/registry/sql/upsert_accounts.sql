-- The registry after the batches.
-- uses: update_status, assign_ids
SELECT * FROM update_status UNION ALL SELECT * FROM assign_ids
