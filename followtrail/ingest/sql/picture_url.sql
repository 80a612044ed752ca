-- Each user's picture.
-- uses: user_profiles
SELECT response_id, profile_pic_url FROM user_profiles WHERE user_object IS NOT NULL
