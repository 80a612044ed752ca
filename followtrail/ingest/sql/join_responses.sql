-- Each active account with every response for its name, if any.
-- uses: extract_profiles, active_accounts
SELECT response_id, account_id, username, coalesce(outcome, 'no_response') AS outcome
FROM active_accounts LEFT JOIN extract_profiles USING (username)
