-- The history.
SELECT id, account_id, follower_count, profile_pic_url, full_name, biography, checked_at
FROM profiles
