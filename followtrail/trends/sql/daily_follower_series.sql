-- One count per account and day, carried over missed days.
-- uses: daily_closes
WITH calendar AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_closes GROUP BY account_id
)
SELECT d.account_id, d.day, followers, if(d.day = c.day, c.readings, 0) AS readings,
       (d.day - c.day)::INT AS days_carried
FROM calendar d ASOF JOIN daily_closes c ON c.account_id = d.account_id AND d.day >= c.day
