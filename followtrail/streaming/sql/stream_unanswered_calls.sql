-- The calls without a response within the timeout.
-- uses: call_waits
SELECT call_id, username, run_id, sent_at FROM call_waits WHERE wait IS NULL
