SELECT Person_ID, list(Customer_ID ORDER BY Customer_ID) AS Customer_IDs, sum(Transactions_Count) AS Transactions_Count,
    sum(Total_Inflows) AS Total_Inflows, sum(Total_Outflows) AS Total_Outflows, max(Last_Transaction_Date) AS Last_Transaction_Date,
    sum(Loans_Count) AS Loans_Count, sum(Total_Loan_Amount) AS Total_Loan_Amount,
    CASE WHEN bool_and(coalesce(lower(Customer_Status) = 'inactive', false)) AND sum(Transactions_Count) <= 3 THEN 'High'
         WHEN date_diff('day', max(Last_Transaction_Date), DATE '2026-04-01') > 90 OR sum(Total_Outflows) > sum(Total_Inflows) THEN 'Medium'
         ELSE 'Low' END AS Churn_Risk
FROM customer_360 JOIN (
    SELECT Customer_ID, CASE WHEN First_Name = '' OR Last_Name = '' OR First_Name IS NULL OR Last_Name IS NULL OR Birth_Date IS NULL
        THEN Customer_ID ELSE min(Customer_ID) OVER (PARTITION BY lower(First_Name), lower(Last_Name), Birth_Date) END AS Person_ID
    FROM clean_customers) USING (Customer_ID)
GROUP BY Person_ID
