-- The gain in the week before and after each change.
-- uses: profile_changes, readings
WITH counts AS (
    SELECT snapshot_id, field, c.account_id, changed_at,
           arg_max(follower_count, nth) FILTER (
               checked_at BETWEEN changed_at - INTERVAL 9 DAY AND changed_at - INTERVAL 7 DAY
           ) AS earlier,
           arg_max(follower_count, nth) FILTER (
               checked_at BETWEEN changed_at - INTERVAL 2 DAY AND changed_at
           ) AS at_change,
           arg_max(follower_count, nth) FILTER (
               checked_at BETWEEN changed_at + INTERVAL 5 DAY AND changed_at + INTERVAL 7 DAY
           ) AS later
    FROM profile_changes c LEFT JOIN readings USING (account_id)
    GROUP BY snapshot_id, field, c.account_id, changed_at
)
SELECT snapshot_id, field, account_id, changed_at, at_change::BIGINT - earlier AS gain_before,
       later::BIGINT - at_change AS gain_after
FROM counts
