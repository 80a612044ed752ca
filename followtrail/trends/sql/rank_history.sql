-- Weekly ranks of the active accounts.
-- uses: readings, active_accounts
WITH tracked AS (
    SELECT * FROM readings SEMI JOIN active_accounts USING (account_id)
), ranks AS (
    SELECT w.week_start, account_id, arg_max(follower_count, nth) AS followers,
           rank() OVER (PARTITION BY w.week_start ORDER BY followers DESC) AS follower_rank
    FROM (SELECT DISTINCT week_start FROM tracked) w JOIN tracked r ON r.week_start <= w.week_start
    GROUP BY w.week_start, account_id
)
SELECT r.*, p.follower_rank - r.follower_rank AS places_gained
FROM ranks r LEFT JOIN ranks p ON p.account_id = r.account_id AND p.week_start = r.week_start - 7
