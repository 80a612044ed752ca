-- Each user's count.
-- uses: user_profiles
SELECT response_id, if(count_type IS NULL, -1, follower_count) AS follower_count
FROM user_profiles WHERE user_object IS NOT NULL
