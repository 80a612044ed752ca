-- The accounts of one name.
SELECT * FROM accounts WHERE username = 'velquorin.daily'
