-- The history after a run.
-- uses: append_snapshots
SELECT * FROM profiles UNION ALL SELECT * FROM append_snapshots
