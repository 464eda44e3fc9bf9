SELECT Customer_ID, First_Name, Last_Name, Total_Inflows, Total_Outflows, Churn_Risk
FROM customer_360 WHERE Total_Inflows > 5000 ORDER BY Total_Inflows DESC
