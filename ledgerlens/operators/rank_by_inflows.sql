SELECT Customer_ID, First_Name, Last_Name, Total_Inflows,
    CAST(rank() OVER (ORDER BY Total_Inflows DESC) AS INTEGER) AS inflow_rank
FROM customer_360 ORDER BY inflow_rank, Customer_ID
