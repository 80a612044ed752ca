-- The content of every placed snapshot, numbered per account in time order.
SELECT id, account_id, checked_at, full_name, biography,
       string_split(profile_pic_url, '?')[1] AS picture,
       row_number() OVER (PARTITION BY account_id ORDER BY checked_at, id) AS nth
FROM profiles WHERE account_id IS NOT NULL AND checked_at IS NOT NULL
