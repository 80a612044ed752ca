-- One flat record per response.
-- uses: user_profiles
SELECT response_id, username, fetched_at, outcome,
       if(outcome = 'ok', follower_count, -1) AS follower_count,
       if(outcome = 'ok', profile_pic_url, '') AS profile_pic_url,
       if(outcome = 'ok', full_name, '') AS full_name,
       if(outcome = 'ok', biography, '') AS biography
FROM user_profiles
