SELECT Customer_ID, First_Name, Last_Name, Total_Outflows,
    CAST(dense_rank() OVER (ORDER BY Total_Outflows DESC) AS INTEGER) AS dense_outflow_rank
FROM customer_360 ORDER BY dense_outflow_rank, Customer_ID
