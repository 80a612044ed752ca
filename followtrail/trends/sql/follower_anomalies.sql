-- The gains that lie more than ten median deviations from the account's median.
-- uses: daily_gains
WITH usual AS (
    SELECT account_id, median(gain) AS usual_gain FROM daily_gains
    GROUP BY account_id HAVING count(*) >= 14
), spreads AS (
    SELECT account_id, usual_gain, median(abs(gain - usual_gain)) AS spread
    FROM daily_gains JOIN usual USING (account_id) GROUP BY account_id, usual_gain
)
SELECT account_id, day, gain, usual_gain, spread, (gain - usual_gain) / greatest(spread, 1) AS score
FROM daily_gains JOIN spreads USING (account_id) WHERE abs(score) > 10
