-- Each distinct response with its user object, where it has one.
WITH parsed AS (
    SELECT DISTINCT *, coalesce(json_valid(body), false) AS is_json FROM responses
), found AS (
    SELECT *, if(is_json, body, NULL) -> '$.results[0].content.data.user' AS found FROM parsed
)
SELECT * EXCLUDE (found),
       if(http_status = 200 AND json_type(found) = 'OBJECT', found, NULL) AS user_object
FROM found
