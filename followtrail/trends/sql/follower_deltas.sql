-- Each reading against the one before.
-- uses: readings
SELECT r.id, r.account_id, r.checked_at, r.follower_count,
       r.follower_count::BIGINT - p.follower_count AS gain,
       epoch_us(r.checked_at) - epoch_us(p.checked_at) AS elapsed_us,
       gain / nullif(p.follower_count, 0) AS relative_gain
FROM readings r LEFT JOIN readings p ON p.account_id = r.account_id AND p.nth = r.nth - 1
