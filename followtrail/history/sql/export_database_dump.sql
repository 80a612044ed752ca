-- Every account and snapshot as a line of a text export, unless the database would refuse it.
WITH checked AS (
    SELECT *, contains(concat(username, status), chr(0)) OR length(username) > 255
        OR length(coalesce(status, '')) > 50 AS is_bad
    FROM accounts
), registry AS (
    SELECT *, CASE WHEN is_bad THEN 'bad_value'
        WHEN id > min(id) FILTER (NOT is_bad) OVER (PARTITION BY username) THEN 'duplicate'
        ELSE 'exported' END AS outcome
    FROM checked
), both_tables AS (
    SELECT 'accounts' AS table_name, id, outcome,
        [id::VARCHAR, username, status, created_at::VARCHAR] AS fields
    FROM registry
    UNION ALL
    SELECT 'profiles', id,
        CASE WHEN contains(concat(profile_pic_url, full_name, biography), chr(0))
                OR length(full_name) > 255 THEN 'bad_value'
            WHEN account_id IS NOT NULL
                AND account_id NOT IN (SELECT id FROM registry WHERE outcome = 'exported')
                THEN 'unknown_account'
            ELSE 'exported' END,
        [id::VARCHAR, account_id::VARCHAR, follower_count::VARCHAR, profile_pic_url, full_name,
            biography, checked_at::VARCHAR]
    FROM profiles
)
SELECT table_name, id, outcome, if(outcome = 'exported', array_to_string([
    coalesce(replace(replace(replace(replace(
        field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
    FOR field IN fields], chr(9)), NULL) AS line_text
FROM both_tables
