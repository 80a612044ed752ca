-- Each account's largest loss from a peak.
-- uses: readings
WITH peaks AS (
    SELECT *, max(follower_count) OVER (PARTITION BY account_id ORDER BY nth) AS peak_count
    FROM readings
), troughs AS (
    SELECT *, peak_count::BIGINT - follower_count AS loss FROM peaks WHERE loss > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC, nth) = 1
)
SELECT account_id, peak_count, min(r.checked_at) FILTER (r.follower_count = peak_count) AS peak_at,
       loss, t.checked_at AS trough_at,
       min(r.checked_at) FILTER (r.nth > t.nth AND r.follower_count >= peak_count) AS recovered_at
FROM troughs t JOIN readings r USING (account_id)
GROUP BY account_id, peak_count, loss, t.checked_at
