-- The time of each snapshot made from a response.
-- uses: rebuilt_snapshots
SELECT id, account_id, checked_at FROM rebuilt_snapshots
