-- The least-squares line through each account's closes.
-- uses: daily_closes
SELECT account_id, count(*) AS days, regr_slope(followers, day - DATE '2024-01-01') AS slope,
       if(min(followers) < max(followers), regr_r2(followers, day - DATE '2024-01-01'), NULL)
           AS r_squared
FROM daily_closes GROUP BY account_id HAVING count(*) >= 2
