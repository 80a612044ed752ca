-- Each distinct call with its wait in microseconds, null if nothing answered within 30 seconds.
SELECT *, (
    SELECT epoch_us(min(fetched_at)) FROM responses r
    WHERE r.username = c.username AND fetched_at BETWEEN sent_at AND sent_at + INTERVAL 30 SECOND
) - epoch_us(sent_at) AS wait
FROM (SELECT DISTINCT * FROM fetch_calls) c
