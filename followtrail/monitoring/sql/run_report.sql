-- What each run achieved.
-- uses: run_periods, extract_profiles
WITH stored AS (
    SELECT run_id, triggered_at, count(id) AS snapshots, max(checked_at) AS checked_at
    FROM run_periods LEFT JOIN profiles ON checked_at >= triggered_at AND checked_at < ends_at
    GROUP BY run_id, triggered_at
), fetched AS (
    SELECT run_id, count(response_id) AS responses,
           count(*) FILTER (outcome = 'ok') AS ok_responses,
           count(DISTINCT username) - count(DISTINCT username) FILTER (outcome = 'ok')
               AS failed_usernames,
           max(fetched_at) AS fetched_at
    FROM run_periods LEFT JOIN extract_profiles
        ON fetched_at >= triggered_at AND fetched_at < ends_at
    GROUP BY run_id
)
SELECT run_id, triggered_at, snapshots, responses, ok_responses, failed_usernames,
       greatest(checked_at, fetched_at) AS last_activity
FROM stored JOIN fetched USING (run_id)
