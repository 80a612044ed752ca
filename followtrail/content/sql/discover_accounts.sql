-- The mentioned handles that are neither registered nor asked to be deleted.
-- uses: biography_mentions, latest_profiles
SELECT handle, count(*) AS mentioned_by, sum(greatest(follower_count, 0))::BIGINT AS audience,
       first(account_id ORDER BY greatest(follower_count, 0) DESC, account_id) AS top_account_id
FROM biography_mentions JOIN latest_profiles USING (account_id)
WHERE mentioned_id IS NULL AND handle NOT IN (
    SELECT translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM delete_requests
)
GROUP BY handle
