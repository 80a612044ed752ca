-- The appended snapshots once the stream has ended.
-- uses: append_snapshots
SELECT * FROM append_snapshots
