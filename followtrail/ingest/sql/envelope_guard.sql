-- Whether each successful call's body holds a user.
-- uses: response_users
SELECT response_id, user_object IS NOT NULL AS has_user FROM response_users WHERE http_status = 200
