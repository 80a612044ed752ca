-- Every account, newest first.
SELECT row_number() OVER (ORDER BY a.created_at DESC NULLS FIRST, id DESC) AS list_position,
       id, username, status,
       replace(strftime(a.created_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_at
FROM accounts a
