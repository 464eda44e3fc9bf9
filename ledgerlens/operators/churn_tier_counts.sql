SELECT Churn_Risk, count(*) AS Customers_Count, sum(Total_Inflows) AS Total_Inflows,
    sum(Total_Outflows) AS Total_Outflows
FROM customer_360 GROUP BY Churn_Risk
ORDER BY CASE Churn_Risk WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END
