-- The leaderboard from the snapshots up to 1 March 2024.
-- uses: active_accounts
WITH latest AS (
    SELECT * FROM profiles WHERE checked_at <= TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC, id DESC) = 1
)
SELECT row_number() OVER (
           ORDER BY follower_count DESC NULLS FIRST, username, account_id
       ) AS list_position,
       account_id, username, follower_count, profile_pic_url, full_name, biography, checked_at
FROM active_accounts JOIN latest USING (account_id)
