-- The calls that no active period of their name covers.
-- uses: status_history
SELECT call_id, c.username, sent_at,
       if(count(account_id) > 0, 'not_active', 'unregistered') AS reason
FROM fetch_calls c LEFT JOIN status_history h ON h.username = c.username
    AND sent_at >= coalesce(valid_from, '-infinity') AND sent_at < coalesce(valid_to, 'infinity')
GROUP BY call_id, c.username, sent_at HAVING count(*) FILTER (status = 'active') = 0
