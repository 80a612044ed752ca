-- Outcomes per hour-long window, starting every quarter of an hour.
-- uses: extract_profiles
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - quarters * INTERVAL 15 MINUTE AS window_start,
       count(*) AS responses, count(*) FILTER (outcome = 'ok') AS ok_responses,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome NOT IN ('ok', 'http_error')) AS bad_bodies,
       count(*) FILTER (outcome <> 'ok') / count(*) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM extract_profiles)
WHERE fetched_at IS NOT NULL GROUP BY ALL
