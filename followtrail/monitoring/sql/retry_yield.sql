-- What followed each kind of failure, by the time until the name's next response.
-- uses: extract_profiles
WITH followed AS (
    SELECT outcome, lead(outcome) OVER w AS next_outcome,
           lead(fetched_at) OVER w - fetched_at AS pause
    FROM extract_profiles WHERE fetched_at IS NOT NULL
    WINDOW w AS (PARTITION BY username ORDER BY fetched_at, response_id)
)
SELECT outcome AS failure,
       CASE WHEN pause <= INTERVAL 1 MINUTE THEN 'up_to_minute'
            WHEN pause <= INTERVAL 1 HOUR THEN 'up_to_hour'
            WHEN pause <= INTERVAL 1 DAY THEN 'up_to_day' ELSE 'longer' END AS waited,
       count(*) AS retries, count(*) FILTER (next_outcome = 'ok') AS successes,
       successes / retries AS success_rate
FROM followed WHERE outcome <> 'ok' AND next_outcome IS NOT NULL GROUP BY failure, waited
