-- Each run lasts until the next is triggered.
SELECT run_id, triggered_at, row_number() OVER w AS run_number,
       lead(triggered_at, 1, TIMESTAMP 'infinity') OVER w AS ends_at
FROM scrape_runs WINDOW w AS (ORDER BY triggered_at, run_id)
