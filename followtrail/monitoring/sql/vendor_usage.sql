-- Calls and repeats by day and origin, with subtotals.
WITH calls AS (
    SELECT username, sent_at::DATE::VARCHAR AS sent_on,
           CASE WHEN run_id IS NULL THEN 'on_demand'
                WHEN started_by IN ('cron', 'manual') THEN started_by ELSE 'unknown' END AS sent_by,
           row_number() OVER (PARTITION BY username, sent_at::DATE ORDER BY sent_at, call_id) AS nth
    FROM (SELECT DISTINCT * FROM fetch_calls) LEFT JOIN scrape_runs USING (run_id)
)
SELECT coalesce(sent_on, 'all') AS day, coalesce(sent_by, 'all') AS origin, count(*) AS calls,
       count(*) FILTER (nth > 1) AS repeat_calls, count(DISTINCT username) AS usernames
FROM calls GROUP BY CUBE (sent_on, sent_by)
