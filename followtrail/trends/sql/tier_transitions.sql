-- Moves between size classes from month to month.
-- uses: readings
WITH tiers AS (
    SELECT account_id, month_start, length(arg_max(follower_count, nth)::VARCHAR)::INT AS tier
    FROM readings GROUP BY account_id, month_start
), earlier AS (
    SELECT account_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, tier FROM tiers
)
SELECT month_start, coalesce(earlier.tier, 0) AS from_tier, coalesce(tiers.tier, 0) AS to_tier,
       count(*) AS accounts
FROM tiers FULL JOIN earlier USING (account_id, month_start)
WHERE month_start IN (SELECT month_start FROM tiers INTERSECT SELECT month_start FROM earlier)
GROUP BY ALL
