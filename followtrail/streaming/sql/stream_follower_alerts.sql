-- The closes that differ sharply from the day before.
-- uses: daily_gains
SELECT account_id, day, snapshot_id, previous_followers, followers
FROM daily_gains WHERE abs(gain) >= 100 AND abs(gain) * 10 >= previous_followers
