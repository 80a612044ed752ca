-- Due runs, covered runs and the longest gap of each active account.
-- uses: run_periods, active_accounts
WITH due AS (
    SELECT a.id AS account_id, run_number, EXISTS (
        SELECT 1 FROM profiles p
        WHERE p.account_id = a.id AND checked_at >= triggered_at AND checked_at < ends_at
    ) AS covered
    FROM accounts a JOIN run_periods
        ON triggered_at < TIMESTAMP '2024-04-01'
            AND triggered_at >= coalesce(created_at, '-infinity')
), spells AS (
    SELECT *, count(*) FILTER (covered) OVER (PARTITION BY account_id ORDER BY run_number) AS spell
    FROM due
), counted AS (
    SELECT account_id, count(*) AS runs, count(*) FILTER (NOT covered) AS missed
    FROM spells GROUP BY account_id, spell
)
SELECT account_id, coalesce(sum(runs), 0)::BIGINT AS runs_due,
       coalesce(sum(runs - missed), 0)::BIGINT AS runs_covered,
       coalesce(max(missed), 0) AS longest_gap
FROM active_accounts LEFT JOIN counted USING (account_id) GROUP BY account_id
