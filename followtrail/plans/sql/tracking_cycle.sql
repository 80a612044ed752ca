-- The leaderboard after batches, deletes and responses, in that order.
-- uses: upsert_accounts, extract_profiles
WITH removed AS (
    SELECT id FROM upsert_accounts a
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY id)
        <= (SELECT count(DISTINCT request_id) FROM delete_requests r WHERE r.username = a.username)
), active AS (
    SELECT id AS account_id, username FROM upsert_accounts ANTI JOIN removed USING (id)
    WHERE status = 'active'
), kept AS (
    SELECT * FROM profiles p ANTI JOIN removed r ON r.id = p.account_id
), history AS (
    SELECT * FROM kept
    UNION ALL
    SELECT response_id, account_id, follower_count, profile_pic_url, full_name, biography,
           coalesce(fetched_at, TIMESTAMP '2024-04-15')
    FROM extract_profiles
    JOIN (SELECT username, min(account_id) AS account_id FROM active GROUP BY username)
        USING (username)
    WHERE outcome = 'ok' AND response_id NOT IN (SELECT id FROM kept)
), latest AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC
    ) = 1
)
SELECT row_number() OVER (ORDER BY follower_count DESC NULLS FIRST, username, account_id)
           AS list_position,
       account_id, username, follower_count, profile_pic_url, full_name, biography,
       replace(strftime(checked_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS checked_at
FROM active JOIN latest USING (account_id)
