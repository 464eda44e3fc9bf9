SELECT t.Transaction_Month, count(DISTINCT a.Customer_ID) AS Active_Customers,
    count(DISTINCT t.Account_ID) AS Active_Accounts
FROM clean_transactions t JOIN clean_accounts a ON t.Account_ID = a.Account_ID
GROUP BY t.Transaction_Month ORDER BY t.Transaction_Month NULLS FIRST
