SELECT a.Customer_ID, count(*) AS Transactions_Count,
    sum(CASE WHEN lower(trim(t.Direction, ' ')) = 'in' THEN abs(t.Amount) ELSE 0 END) AS Total_Inflows,
    sum(CASE WHEN lower(trim(t.Direction, ' ')) = 'out' THEN abs(t.Amount) ELSE 0 END) AS Total_Outflows,
    max(t.Transaction_Date) AS Last_Transaction_Date
FROM (SELECT DISTINCT * FROM bank_transactions) t
JOIN loaded_accounts a ON a.Account_ID = t.Account_ID
WHERE a.Customer_ID IS NOT NULL
GROUP BY a.Customer_ID
