SELECT Activity_Band, Customers_Count, Inactive_Count,
    CASE WHEN Customers_Count > 0 THEN CAST((2 * (Inactive_Count * 100) * 100 + (Customers_Count)) // (2 * (Customers_Count)) AS DECIMAL(18,0)) * 0.01 END AS Inactive_Rate_Pct
FROM (
    SELECT CASE WHEN Transactions_Count <= 3 THEN 'low' ELSE 'other' END AS Activity_Band,
        count(*) AS Customers_Count,
        count(*) FILTER (WHERE lower(Customer_Status) = 'inactive') AS Inactive_Count
    FROM customer_360 GROUP BY 1
)
