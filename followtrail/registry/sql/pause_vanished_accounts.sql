-- The active accounts whose last three or more answers found no user.
-- uses: extract_profiles, active_accounts
WITH answers AS (
    SELECT * FROM extract_profiles
    WHERE outcome <> 'http_error' AND fetched_at IS NOT NULL
), missing AS (
    SELECT username, count(*) AS missing_count, min(fetched_at) AS missing_since
    FROM answers a
    WHERE NOT EXISTS (
        SELECT 1 FROM answers b
        WHERE b.username = a.username AND b.outcome <> 'no_user'
          AND (b.fetched_at, b.response_id) >= (a.fetched_at, a.response_id)
    )
    GROUP BY username
)
SELECT account_id, username, missing_count, missing_since, 'paused' AS new_status
FROM active_accounts JOIN missing USING (username) WHERE missing_count >= 3
