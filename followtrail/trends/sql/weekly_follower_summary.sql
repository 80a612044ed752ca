-- Each account's counts by week.
-- uses: readings
WITH weeks AS (
    SELECT account_id, week_start, arg_min(follower_count, nth) AS first_count,
           arg_max(follower_count, nth) AS last_count, min(follower_count) AS min_count,
           max(follower_count) AS max_count, count(*) AS readings
    FROM readings GROUP BY account_id, week_start
)
SELECT w.*, w.last_count::BIGINT - p.last_count AS gain
FROM weeks w LEFT JOIN weeks p ON p.account_id = w.account_id AND p.week_start = w.week_start - 7
