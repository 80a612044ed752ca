-- The series of two or more calls for a name that are at most ten minutes apart.
WITH gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY username ORDER BY sent_at) AS gap
    FROM (SELECT DISTINCT * FROM fetch_calls)
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY username ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT username, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS calls
FROM bursts GROUP BY username, burst HAVING count(*) >= 2
