-- The series of two or more consecutive failures of a name.
-- uses: extract_profiles
WITH ordered AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER w AS series, lead(fetched_at) OVER w AS next_at,
           row_number() OVER w AS nth
    FROM extract_profiles WHERE fetched_at IS NOT NULL
    WINDOW w AS (PARTITION BY username ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY nth) AS first_response_id, username,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS failures,
       last(outcome ORDER BY nth) AS last_outcome,
       last(next_at ORDER BY nth) AS recovered_at
FROM ordered WHERE outcome <> 'ok' GROUP BY username, series HAVING count(*) >= 2
