-- The snapshots that thinning before 4 March 2024 keeps.
SELECT * FROM profiles
WHERE account_id IS NULL OR checked_at IS NULL OR checked_at >= TIMESTAMP '2024-03-04'
UNION ALL
SELECT * FROM profiles WHERE account_id IS NOT NULL AND checked_at < TIMESTAMP '2024-03-04'
QUALIFY row_number() OVER (
    PARTITION BY account_id, date_trunc('week', checked_at) ORDER BY checked_at DESC, id DESC
) = 1
