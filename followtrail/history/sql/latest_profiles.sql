-- The leaderboard.
-- uses: join_latest
SELECT row_number() OVER (ORDER BY follower_count DESC NULLS FIRST, username, account_id)
           AS list_position,
       * EXCLUDE (checked_at),
       replace(strftime(checked_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS checked_at
FROM join_latest
