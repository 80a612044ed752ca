-- The entries of each batch in list order, or one row for a batch that is refused.
WITH batches AS (
    SELECT DISTINCT batch_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM account_batches
), lists AS (
    SELECT batch_id, arg_max(m.value, m.id) AS list
    FROM batches, json_each(body) m WHERE m.key = 'accounts' GROUP BY ALL
), items AS (
    SELECT batch_id, m.key::INT AS entry_index, m.value AS item
    FROM (SELECT * FROM lists WHERE json_type(list) = 'ARRAY'), json_each(list) m
), fields AS (
    SELECT batch_id, entry_index, m.key, m.type, m.value ->> '$' AS text
    FROM items, json_each(item) m
    QUALIFY row_number() OVER (PARTITION BY batch_id, entry_index, m.key ORDER BY m.id DESC) = 1
), entries AS (
    SELECT batch_id, entry_index, u.text AS username,
           CASE WHEN s.type IS NULL THEN 'active' ELSE s.text END AS status,
           u.type IS NOT DISTINCT FROM 'VARCHAR'
               AND coalesce(s.type, 'NULL') IN ('NULL', 'VARCHAR') AS well_typed
    FROM items
    LEFT JOIN (SELECT * FROM fields WHERE key = 'username') u USING (batch_id, entry_index)
    LEFT JOIN (SELECT * FROM fields WHERE key = 'status') s USING (batch_id, entry_index)
), accepted AS (
    SELECT batch_id FROM lists WHERE json_type(list) = 'ARRAY'
    EXCEPT SELECT batch_id FROM entries WHERE NOT well_typed
)
SELECT batch_id, entry_index, received_at, username, status,
       CASE WHEN length(username) > 255 THEN 'name_too_long'
            WHEN length(status) > 50 THEN 'status_too_long'
            ELSE 'valid' END AS verdict
FROM entries JOIN accepted USING (batch_id) JOIN batches USING (batch_id)
UNION ALL
SELECT batch_id, -1, received_at, NULL, NULL, 'refused'
FROM batches ANTI JOIN accepted USING (batch_id)
