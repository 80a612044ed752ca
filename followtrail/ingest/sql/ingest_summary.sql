-- Responses of active names by outcome, and active accounts without any.
-- uses: extract_profiles, active_accounts
SELECT outcome, count(*) AS n
FROM (
    SELECT outcome FROM extract_profiles SEMI JOIN active_accounts USING (username)
    UNION ALL
    SELECT 'no_response' FROM active_accounts ANTI JOIN responses USING (username)
)
GROUP BY outcome
