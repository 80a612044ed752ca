-- Each account's last reading of each day.
-- uses: readings
SELECT account_id, day, arg_max(follower_count, nth) AS followers, arg_max(id, nth) AS snapshot_id,
       count(*) AS readings
FROM readings GROUP BY account_id, day
