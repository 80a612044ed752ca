-- The hashtags in each account's last biography of each week.
WITH weekly AS (
    SELECT *, date_trunc('week', checked_at)::DATE AS week_start
    FROM profiles WHERE account_id IS NOT NULL AND checked_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, week_start ORDER BY checked_at DESC, id DESC
    ) = 1
), carried AS (
    SELECT DISTINCT week_start, account_id, follower_count,
           lower(unnest(regexp_extract_all(biography, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM weekly
)
SELECT week_start, hashtag, count(*) AS accounts,
       sum(greatest(follower_count, 0))::BIGINT AS followers
FROM carried GROUP BY week_start, hashtag
