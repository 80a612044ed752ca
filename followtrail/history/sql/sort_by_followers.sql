-- The current profiles, most followed first.
-- uses: join_latest
SELECT * FROM join_latest ORDER BY follower_count DESC NULLS FIRST, username, account_id
