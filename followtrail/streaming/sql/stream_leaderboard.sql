-- The hundred most followed active accounts once the stream has ended.
-- uses: refresh_latest_table, active_accounts
SELECT (row_number() OVER (ORDER BY follower_count DESC, username, account_id))::INT AS place,
       account_id, username, follower_count, checked_at
FROM refresh_latest_table JOIN active_accounts USING (account_id)
WHERE follower_count IS NOT NULL QUALIFY place <= 100
