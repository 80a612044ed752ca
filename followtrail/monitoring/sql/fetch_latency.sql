-- Daily percentiles of the waits.
-- uses: call_waits
WITH days AS (
    SELECT sent_at::DATE AS day, count(*) AS calls, count(wait) AS answered,
           list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
    FROM call_waits GROUP BY ALL
)
SELECT day, calls, answered, waits[ceil(answered * 50 / 100)::BIGINT] AS p50_us,
       waits[ceil(answered * 95 / 100)::BIGINT] AS p95_us, waits[answered] AS max_us
FROM days
