-- Each name's first valid entry and the status of its last.
-- uses: valid_entries
SELECT username, first(received_at ORDER BY turn) AS received_at,
       first(batch_id ORDER BY turn) AS batch_id, first(entry_index ORDER BY turn) AS entry_index,
       last(status ORDER BY turn) AS status
FROM valid_entries GROUP BY username
