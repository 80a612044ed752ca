-- The snapshots and accounts that break each rule.
WITH checked AS (
    SELECT p.*, created_at, min(p.id) OVER (PARTITION BY account_id, checked_at) AS first_id
    FROM profiles p LEFT JOIN accounts a ON a.id = p.account_id
), rules(rule) AS (
    VALUES ('no_account'), ('no_time'), ('no_count'), ('negative_count'), ('no_picture'),
           ('no_name'), ('no_biography'), ('same_instant'), ('before_registration')
)
SELECT rule, count(id) AS snapshots, count(DISTINCT account_id) AS accounts,
       count(id) / nullif((SELECT count(*) FROM profiles), 0) AS share
FROM rules LEFT JOIN checked ON CASE rule
    WHEN 'no_account' THEN account_id IS NULL
    WHEN 'no_time' THEN checked_at IS NULL
    WHEN 'no_count' THEN follower_count IS NULL
    WHEN 'negative_count' THEN follower_count < 0
    WHEN 'no_picture' THEN coalesce(profile_pic_url, '') = ''
    WHEN 'no_name' THEN coalesce(full_name, '') = ''
    WHEN 'no_biography' THEN coalesce(biography, '') = ''
    WHEN 'same_instant' THEN account_id IS NOT NULL AND checked_at IS NOT NULL AND id > first_id
    WHEN 'before_registration' THEN checked_at < created_at
END
GROUP BY rule
