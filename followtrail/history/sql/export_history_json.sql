-- Every snapshot as a JSON record.
SELECT p.id, json_object(
    'username', username, 'follower_count', follower_count, 'profile_pic_url', profile_pic_url,
    'full_name', full_name, 'biography', biography,
    'checked_at', replace(strftime(checked_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
)::VARCHAR AS document
FROM profiles p LEFT JOIN accounts a ON a.id = p.account_id
