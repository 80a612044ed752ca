-- The counters whose key mentions following.
-- uses: user_fields
SELECT response_id, key_name, count_value, key_name = 'edge_followed_by' AS is_expected
FROM user_fields WHERE key_name ILIKE '%follow%' AND count_type IS NOT NULL
