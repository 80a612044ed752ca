-- One name's snapshots, newest first.
SELECT a.id AS account_id,
       row_number() OVER (PARTITION BY a.id ORDER BY checked_at DESC NULLS FIRST, p.id DESC)
           AS recency,
       status, p.id AS snapshot_id, follower_count, profile_pic_url, full_name, biography,
       checked_at
FROM accounts a LEFT JOIN profiles p ON p.account_id = a.id
WHERE username = 'velquorin.daily'
