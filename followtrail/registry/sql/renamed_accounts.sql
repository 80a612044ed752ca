-- The accounts whose vanished name has a successor, and the account that carries on.
WITH answers AS (
    SELECT *, rank() OVER (ORDER BY looked_up_at, lookup_id) AS turn
    FROM user_lookups WHERE http_status = 200 AND looked_up_at IS NOT NULL
), names AS (
    SELECT username, arg_max(platform_id, turn) AS platform_id, max(turn) AS turn,
        arg_max_null(platform_id, turn) IS NOT NULL AS lives
    FROM answers GROUP BY username
), living AS (
    SELECT platform_id, arg_max(username, turn) AS new_username FROM names WHERE lives GROUP BY ALL
), renamed AS (
    SELECT id AS account_id, username AS old_username, new_username, platform_id,
        coalesce((SELECT min(id) FROM accounts held WHERE held.username = new_username),
            min(id) OVER (PARTITION BY new_username)) AS kept_id
    FROM accounts JOIN names USING (username) JOIN living USING (platform_id) WHERE NOT lives
)
SELECT *, (
    SELECT count(*) FROM profiles LEFT JOIN renamed moved USING (account_id)
    WHERE coalesce(moved.kept_id, account_id) = renamed.kept_id
) AS snapshots
FROM renamed
