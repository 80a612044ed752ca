-- Each active account beside its newest snapshot.
-- uses: active_accounts, latest_per_account
SELECT account_id, username, follower_count, profile_pic_url, full_name, biography, checked_at
FROM active_accounts JOIN latest_per_account USING (account_id)
