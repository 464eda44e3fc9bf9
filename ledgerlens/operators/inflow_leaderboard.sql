SELECT Customer_ID, Total_Inflows, CAST(rank() OVER (ORDER BY Total_Inflows DESC) AS INTEGER) AS "Rank"
FROM customer_360
