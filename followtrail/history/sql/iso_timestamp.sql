-- Each snapshot's time as text.
SELECT id, replace(strftime(checked_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS checked_at
FROM profiles
