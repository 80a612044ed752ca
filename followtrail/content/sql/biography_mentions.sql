-- The handles in the current biographies, from the texts on either side of each @.
-- uses: latest_profiles
WITH found AS (
    SELECT account_id, unnest(string_split(biography, '@')[:-2]) AS preceding_text,
           unnest(string_split(biography, '@')[2:]) AS following_text
    FROM latest_profiles
), handles AS (
    SELECT DISTINCT account_id,
           lower(rtrim(regexp_extract(following_text, '^[A-Za-z0-9_.]*'), '.')) AS handle
    FROM found WHERE NOT regexp_matches(preceding_text, '[A-Za-z0-9_]$')
)
SELECT account_id, handle, (
    SELECT min(id) FROM accounts
    WHERE translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = handle
) AS mentioned_id
FROM handles WHERE handle <> ''
