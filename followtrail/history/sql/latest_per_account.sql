-- Each account's newest snapshot.
SELECT * FROM profiles WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC
) = 1
