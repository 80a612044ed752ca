-- The keys of each user object, the last of repeated ones, with the `count` inside their value.
-- uses: response_users
WITH fields AS (
    SELECT response_id, fetched_at, m.key AS key_name, m.type, m.value AS field
    FROM response_users, json_each(user_object) m
    QUALIFY row_number() OVER (PARTITION BY response_id, m.key ORDER BY m.id DESC) = 1
), counts AS (
    SELECT response_id, key_name, m.type AS count_type, m.value ->> '$' AS count_text
    FROM fields, json_each(field) m WHERE m.key = 'count'
    QUALIFY row_number() OVER (PARTITION BY response_id, key_name ORDER BY m.id DESC) = 1
)
SELECT response_id, fetched_at, key_name, type, field ->> '$' AS text, count_type, count_text,
       if(regexp_full_match(count_text, '-?[0-9]+'), try_cast(count_text AS BIGINT), NULL)
           AS count_value
FROM fields LEFT JOIN counts USING (response_id, key_name)
