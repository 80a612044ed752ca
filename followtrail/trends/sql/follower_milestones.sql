-- The first reading at or above each power of ten that an account started below.
-- uses: readings
SELECT r.account_id, milestone, arg_min(r.id, r.nth) AS snapshot_id,
       min(r.checked_at) AS reached_at,
       min(r.day - f.day)::INT AS days_taken
FROM readings r
JOIN readings f ON f.account_id = r.account_id AND f.nth = 1
JOIN (SELECT (10 ** range)::BIGINT AS milestone FROM range(3, 10))
    ON f.follower_count < milestone AND r.follower_count >= milestone
GROUP BY r.account_id, milestone
