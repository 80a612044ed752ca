-- The reply to each batch.
-- uses: read_account_batches, upsert_outcomes
WITH counted AS (
    SELECT batch_id,
           batch_id IN (SELECT batch_id FROM read_account_batches WHERE verdict = 'refused')
               AS refused,
           count(*) FILTER (outcome = 'added') AS added,
           count(*) FILTER (outcome <> 'added') AS skipped
    FROM (SELECT DISTINCT batch_id FROM account_batches) LEFT JOIN upsert_outcomes USING (batch_id)
    GROUP BY batch_id
)
SELECT batch_id, refused, if(refused, NULL, added) AS n_added,
       if(refused, NULL, skipped) AS n_skipped,
       'Added ' || n_added || ' new accounts, skipped ' || n_skipped AS message
FROM counted
