-- Each week's ten biggest gainers and losers.
-- uses: weekly_follower_summary, active_accounts
SELECT week_start, if(gain > 0, 'up', 'down') AS direction,
       (row_number() OVER (
           PARTITION BY week_start, gain > 0 ORDER BY abs(gain) DESC, account_id
       ))::INT AS place,
       account_id, username, last_count AS followers, gain
FROM weekly_follower_summary JOIN active_accounts USING (account_id)
WHERE gain <> 0 QUALIFY place <= 10
