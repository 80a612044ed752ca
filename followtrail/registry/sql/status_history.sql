-- Each account's periods of unchanged status.
-- uses: upsert_accounts, valid_entries
WITH settings AS (
    SELECT id, username, status, NULL::TIMESTAMP AS valid_from, 0 AS turn FROM accounts
    UNION ALL
    SELECT id, username, e.status, received_at, turn
    FROM upsert_accounts JOIN valid_entries e USING (username)
), changes AS (
    SELECT * FROM settings
    WINDOW w AS (PARTITION BY id ORDER BY turn)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT id AS account_id, row_number() OVER w AS version, username, status, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY turn)
