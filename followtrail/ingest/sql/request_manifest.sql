-- One vendor request per active account.
-- uses: active_accounts
SELECT *, json_object('target', 'profile', 'query', username)::VARCHAR AS payload
FROM active_accounts
