SELECT Customer_Segment, count(*) AS Customers_Count FROM clean_customers
GROUP BY Customer_Segment ORDER BY Customers_Count DESC, Customer_Segment NULLS FIRST
