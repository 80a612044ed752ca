-- What each day of the history holds.
SELECT coalesce(checked_at::DATE::VARCHAR, 'undated') AS day, count(*) AS snapshots,
       count(DISTINCT account_id) AS accounts, min(id) AS min_id, max(id) AS max_id,
       sum(follower_count)::BIGINT AS follower_sum
FROM profiles GROUP BY ALL
