-- The active accounts not checked in the 48 hours up to 1 April 2024.
-- uses: active_accounts
SELECT account_id, username, max(checked_at) AS last_checked_at,
       (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(last_checked_at)) // 3600000000 AS hours_behind
FROM active_accounts
LEFT JOIN (FROM profiles WHERE checked_at <= TIMESTAMP '2024-04-01') USING (account_id)
GROUP BY account_id, username
HAVING last_checked_at IS NULL OR last_checked_at < TIMESTAMP '2024-03-30'
