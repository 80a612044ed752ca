-- The active accounts without a success in the last run.
-- uses: extract_profiles, active_accounts
WITH last_run AS (
    SELECT * FROM scrape_runs ORDER BY triggered_at DESC, run_id DESC LIMIT 1
), in_run AS (
    SELECT * FROM extract_profiles WHERE fetched_at >= (SELECT triggered_at FROM last_run)
)
SELECT account_id, username, (SELECT run_id FROM last_run) AS run_id,
       count(response_id) AS attempts,
       coalesce(last(outcome ORDER BY fetched_at, response_id), 'no_response') AS last_outcome
FROM active_accounts LEFT JOIN in_run USING (username)
GROUP BY account_id, username HAVING count(*) FILTER (outcome = 'ok') = 0
