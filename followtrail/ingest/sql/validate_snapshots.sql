-- Whether each user's values fit into the history.
-- uses: user_profiles
SELECT response_id, outcome, length(full_name)::INT AS name_length
FROM user_profiles WHERE user_object IS NOT NULL
