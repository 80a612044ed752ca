-- Observed members and median growth by registration month and age.
-- uses: readings
WITH members AS (
    SELECT id AS account_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM accounts WHERE created_at IS NOT NULL
), months AS (
    SELECT account_id, month_start, arg_max(follower_count, nth) AS closing
    FROM readings GROUP BY account_id, month_start
), starts AS (
    SELECT account_id, follower_count AS opening FROM readings WHERE nth = 1
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS age_months, cohort_size,
       count(*) AS observed, median((closing - opening) / nullif(opening, 0)) AS median_growth
FROM members JOIN months USING (account_id) JOIN starts USING (account_id)
WHERE month_start >= cohort_month GROUP BY ALL
