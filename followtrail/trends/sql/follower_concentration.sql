-- Each day's audience, top share and Gini index, the last from all pairs.
-- uses: daily_closes
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY followers DESC)
              <= ceil(count(*) OVER (PARTITION BY day) / 100) AS is_top
    FROM daily_closes
), pairs AS (
    SELECT day, sum(abs(a.followers - b.followers)) / 2 AS differences
    FROM daily_closes a JOIN daily_closes b USING (day) GROUP BY day
)
SELECT day, count(*) AS accounts, sum(followers)::BIGINT AS total_followers,
       sum(followers) FILTER (is_top) / nullif(sum(followers), 0) AS top_share,
       differences / nullif(count(*) * sum(followers), 0) AS gini
FROM placed JOIN pairs USING (day) GROUP BY day, differences
