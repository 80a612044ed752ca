-- The registry, newest first.
SELECT * FROM accounts ORDER BY created_at DESC NULLS FIRST, id DESC
