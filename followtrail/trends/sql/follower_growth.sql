-- Counts and gains of the active accounts on 1 April 2024.
-- uses: readings, active_accounts
WITH counts AS (
    SELECT account_id, arg_max(follower_count, nth) AS followers,
           arg_max(follower_count, nth) FILTER (checked_at <= TIMESTAMP '2024-03-31') AS ago_1,
           arg_max(follower_count, nth) FILTER (checked_at <= TIMESTAMP '2024-03-25') AS ago_7,
           arg_max(follower_count, nth) FILTER (checked_at <= TIMESTAMP '2024-03-02') AS ago_30
    FROM readings WHERE checked_at <= TIMESTAMP '2024-04-01' GROUP BY account_id
)
SELECT account_id, username, followers, followers::BIGINT - ago_1 AS gain_1d,
       followers::BIGINT - ago_7 AS gain_7d, followers::BIGINT - ago_30 AS gain_30d,
       gain_30d / nullif(ago_30, 0) AS growth_30d
FROM counts JOIN active_accounts USING (account_id)
