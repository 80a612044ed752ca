-- The rows that each deleted name loses and keeps.
WITH limits AS (
    SELECT username, max(requested_at) AS erased_until FROM delete_requests GROUP BY username
), logged AS (
    SELECT username, 'response' AS kind, fetched_at AS happened_at FROM responses
    UNION ALL SELECT username, 'call', sent_at FROM fetch_calls
), judged AS (
    SELECT *, coalesce(happened_at > erased_until, false) AS stays
    FROM limits LEFT JOIN logged USING (username)
)
SELECT username, erased_until,
       count(*) FILTER (kind = 'response' AND NOT stays) AS responses_erased,
       count(*) FILTER (kind = 'response' AND stays) AS responses_kept,
       count(*) FILTER (kind = 'call' AND NOT stays) AS calls_erased,
       count(*) FILTER (kind = 'call' AND stays) AS calls_kept
FROM judged GROUP BY username, erased_until
