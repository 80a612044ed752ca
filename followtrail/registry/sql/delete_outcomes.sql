-- The nth request for a name removes its nth account.
WITH asked AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS nth
    FROM (SELECT DISTINCT * FROM delete_requests)
), held AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY id) AS nth FROM accounts
)
SELECT request_id, username, if(id IS NULL, 'not_found', 'deleted') AS outcome, id AS account_id,
       (SELECT count(*) FROM profiles p WHERE p.account_id = held.id) AS snapshots_removed
FROM asked LEFT JOIN held USING (username, nth)
