-- The profile fields and the outcome of each distinct response, before failures are blanked.
-- uses: response_users, user_fields
WITH fields AS (
    SELECT r.*, c.count_type, c.count_text, try_cast(c.count_value AS INT) AS follower_count,
           CASE WHEN hd.type IS NOT NULL THEN hd.text
                WHEN sd.type IS NOT NULL THEN sd.text ELSE '' END AS profile_pic_url,
           if(n.type IS NULL, '', n.text) AS full_name, if(b.type IS NULL, '', b.text) AS biography
    FROM response_users r
    LEFT JOIN (FROM user_fields WHERE key_name = 'edge_followed_by') c USING (response_id)
    LEFT JOIN (FROM user_fields WHERE key_name = 'profile_pic_url_hd') hd USING (response_id)
    LEFT JOIN (FROM user_fields WHERE key_name = 'profile_pic_url') sd USING (response_id)
    LEFT JOIN (FROM user_fields WHERE key_name = 'full_name') n USING (response_id)
    LEFT JOIN (FROM user_fields WHERE key_name = 'biography') b USING (response_id)
)
SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
               WHEN NOT is_json THEN 'bad_json'
               WHEN user_object IS NULL THEN 'no_user'
               WHEN count_type IS NULL OR count_text = '-1' THEN 'no_count'
               WHEN count_type <> 'NULL' AND follower_count IS NULL THEN 'bad_count'
               WHEN length(full_name) > 255 THEN 'name_too_long'
               ELSE 'ok' END AS outcome
FROM fields
