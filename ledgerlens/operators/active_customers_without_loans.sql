SELECT Customer_ID, First_Name, Last_Name, Transactions_Count, Total_Inflows, Total_Outflows
FROM customer_360 WHERE Loans_Count = 0 AND Transactions_Count >= 5
ORDER BY Transactions_Count DESC, Total_Inflows DESC, Customer_ID
