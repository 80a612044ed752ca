-- The table of latest snapshots once the stream has ended.
-- uses: latest_per_account
SELECT * FROM latest_per_account
