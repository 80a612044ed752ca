-- The series of adjacent ten-minute slots with mostly errors.
WITH answers AS (
    SELECT DISTINCT response_id, username, http_status IS DISTINCT FROM 200 AS failed,
           time_bucket(INTERVAL 10 MINUTE, fetched_at) AS slot
    FROM responses WHERE fetched_at IS NOT NULL
), bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 10 MINUTE AS outage
    FROM answers GROUP BY slot HAVING count(*) FILTER (failed) > count(*) / 2
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at, count(*) AS responses,
       count(*) FILTER (failed) AS errors, count(DISTINCT username) FILTER (failed) AS usernames_hit
FROM answers JOIN bad USING (slot) GROUP BY outage
