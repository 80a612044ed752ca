-- Only status 200 is a success.
SELECT DISTINCT response_id, http_status, http_status IS NOT DISTINCT FROM 200 AS is_ok
FROM responses
