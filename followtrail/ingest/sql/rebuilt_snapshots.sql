-- A snapshot for every successful response of an active name.
-- uses: extract_profiles, active_accounts
SELECT response_id AS id, account_id, follower_count, profile_pic_url, full_name, biography,
       coalesce(fetched_at, TIMESTAMP '2024-04-15') AS checked_at
FROM extract_profiles
JOIN (SELECT username, min(account_id) AS account_id FROM active_accounts GROUP BY username)
    USING (username)
WHERE outcome = 'ok'
