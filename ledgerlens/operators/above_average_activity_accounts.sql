SELECT a.Account_ID, c.Txn_Count
FROM clean_accounts a
JOIN (SELECT Account_ID, count(*) AS Txn_Count FROM clean_transactions GROUP BY Account_ID) c
    ON c.Account_ID = a.Account_ID
WHERE c.Txn_Count * (SELECT count(DISTINCT coalesce(CAST(Account_ID AS VARCHAR), 'none')) FROM clean_transactions)
    > (SELECT count(*) FROM clean_transactions)
