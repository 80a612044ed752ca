-- Whether each successful call's body is JSON.
-- uses: response_users
SELECT response_id, is_json FROM response_users WHERE http_status = 200
