-- Each value that differs from the field's last present one.
-- uses: profile_contents
SELECT id AS snapshot_id, field, account_id, checked_at AS changed_at,
       lag(new_value) OVER (PARTITION BY account_id, field ORDER BY nth) AS old_value, new_value
FROM profile_contents UNPIVOT (new_value FOR field IN (full_name, biography, picture))
WHERE new_value <> '' QUALIFY old_value <> new_value
