-- Trailing means of the daily closes.
-- uses: daily_closes
SELECT c.account_id, c.day, c.followers,
       avg(p.followers) FILTER (p.day > c.day - 7) AS mean_7d, avg(p.followers) AS mean_28d,
       count(*) FILTER (p.day > c.day - 7) AS days_7d, count(*) AS days_28d
FROM daily_closes c
JOIN daily_closes p ON p.account_id = c.account_id AND p.day BETWEEN c.day - 27 AND c.day
GROUP BY c.account_id, c.day, c.followers
