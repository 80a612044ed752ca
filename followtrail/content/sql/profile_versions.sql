-- The series of consecutive snapshots with equal content.
-- uses: profile_contents
WITH marked AS (
    SELECT *, nth - row_number() OVER (
        PARTITION BY account_id, full_name, biography, picture ORDER BY nth
    ) AS series
    FROM profile_contents
)
SELECT account_id, row_number() OVER w AS version, full_name, biography, picture,
       min(checked_at) AS valid_from, lead(min(checked_at)) OVER w AS valid_to,
       count(*) AS snapshots
FROM marked GROUP BY account_id, full_name, biography, picture, series
WINDOW w AS (PARTITION BY account_id ORDER BY min(nth))
