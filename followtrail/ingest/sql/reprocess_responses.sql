-- The rebuilt snapshots against the stored ones.
-- uses: rebuilt_snapshots
SELECT *, CASE WHEN id NOT IN (SELECT id FROM profiles) THEN 'inserted'
               WHEN id IN (SELECT id FROM (FROM rebuilt_snapshots INTERSECT FROM profiles))
                   THEN 'unchanged'
               ELSE 'corrected' END AS action
FROM rebuilt_snapshots
