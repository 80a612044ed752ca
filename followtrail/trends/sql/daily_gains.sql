-- Each close beside that of the calendar day before.
-- uses: daily_closes
SELECT c.*, p.followers AS previous_followers, c.followers::BIGINT - p.followers AS gain
FROM daily_closes c JOIN daily_closes p ON p.account_id = c.account_id AND p.day = c.day - 1
