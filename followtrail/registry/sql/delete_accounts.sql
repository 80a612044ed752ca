-- The account ids that are left in either table after the deletes.
-- uses: delete_outcomes
WITH ids AS (
    (SELECT id FROM accounts UNION SELECT account_id FROM profiles WHERE account_id IS NOT NULL)
    EXCEPT SELECT account_id FROM delete_outcomes
)
SELECT ids.id AS account_id, username, status,
       (SELECT count(*) FROM profiles p WHERE p.account_id = ids.id) AS snapshots
FROM ids LEFT JOIN accounts USING (id)
