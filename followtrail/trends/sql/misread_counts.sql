-- The readings that are far from two neighbours which agree to within a tenth.
-- uses: readings
WITH flanked AS (
    SELECT r.id, r.account_id, r.checked_at, r.follower_count,
           p.follower_count AS previous_count, n.follower_count AS next_count,
           least(previous_count, next_count)::BIGINT AS low,
           greatest(previous_count, next_count)::BIGINT AS high
    FROM readings r
    JOIN readings p ON p.account_id = r.account_id AND p.nth = r.nth - 1
    JOIN readings n ON n.account_id = r.account_id AND n.nth = r.nth + 1
)
SELECT * EXCLUDE (low, high) FROM flanked
WHERE (high - low) * 10 <= high
  AND (follower_count >= 3 * high + 100 OR low >= 3 * follower_count::BIGINT + 100)
