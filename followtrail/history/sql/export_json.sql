-- The JSON record of each active account's newest snapshot.
-- uses: export_history_json, latest_per_account, active_accounts
SELECT account_id, document
FROM export_history_json JOIN latest_per_account USING (id) JOIN active_accounts USING (account_id)
