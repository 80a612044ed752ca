-- Each user's name and biography.
-- uses: user_profiles
SELECT response_id, full_name, biography FROM user_profiles WHERE user_object IS NOT NULL
