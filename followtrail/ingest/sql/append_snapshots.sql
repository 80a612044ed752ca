-- The snapshots that the responses add to the history.
-- uses: rebuilt_snapshots
SELECT * FROM rebuilt_snapshots ANTI JOIN profiles USING (id)
