-- The snapshots with a usable count, numbered per account in time order.
SELECT id, account_id, checked_at, follower_count, checked_at::DATE AS day,
       date_trunc('week', checked_at)::DATE AS week_start,
       date_trunc('month', checked_at)::DATE AS month_start,
       row_number() OVER (PARTITION BY account_id ORDER BY checked_at, id) AS nth
FROM profiles WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count >= 0
