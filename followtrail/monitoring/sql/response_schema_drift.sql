-- The keys and types of the user objects.
-- uses: response_users, user_fields
SELECT key_name,
       CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS responses, count(*) / (SELECT count(user_object) FROM response_users) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM user_fields GROUP BY 1, 2
