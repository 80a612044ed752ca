-- Growth in March 2024 within each size class.
-- uses: readings, active_accounts
WITH counts AS (
    SELECT account_id,
           arg_max(follower_count, nth) FILTER (month_start < DATE '2024-03-01') AS opening,
           arg_max(follower_count, nth) FILTER (month_start = DATE '2024-03-01') AS closing
    FROM readings SEMI JOIN active_accounts USING (account_id) GROUP BY account_id
), growths AS (
    SELECT account_id, length(opening::VARCHAR)::INT AS tier,
           (closing - opening) / opening AS growth
    FROM counts WHERE opening > 0 AND closing IS NOT NULL
)
SELECT *, median(growth) OVER (PARTITION BY tier) AS tier_median,
       percent_rank() OVER (PARTITION BY tier ORDER BY growth) AS share_beaten
FROM growths
