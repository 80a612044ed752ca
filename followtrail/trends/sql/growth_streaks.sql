-- Each account's longest series of growing days.
-- uses: daily_gains
WITH growing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS streak
    FROM daily_gains WHERE gain > 0
)
SELECT account_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       sum(gain)::BIGINT AS gain
FROM growing GROUP BY account_id, streak
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY days DESC, last_day DESC) = 1
