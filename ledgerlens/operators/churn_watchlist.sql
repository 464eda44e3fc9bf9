SELECT Customer_ID, First_Name, Last_Name, Customer_Status, Transactions_Count,
    Days_Since_Last_Transaction, Total_Inflows, Total_Outflows, Churn_Risk
FROM customer_360
ORDER BY CASE Churn_Risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END,
    Days_Since_Last_Transaction DESC NULLS LAST, Customer_ID
