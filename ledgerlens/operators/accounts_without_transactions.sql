SELECT * FROM clean_accounts a
WHERE NOT EXISTS (SELECT 1 FROM clean_transactions t WHERE t.Account_ID = a.Account_ID)
