SELECT Transaction_Month, count(*) AS Transactions_Count,
    sum(Amount_Abs) AS Total_Transaction_Volume
FROM clean_transactions GROUP BY Transaction_Month
ORDER BY Total_Transaction_Volume DESC NULLS LAST, Transaction_Month ASC NULLS FIRST LIMIT 1
