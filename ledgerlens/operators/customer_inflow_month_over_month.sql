SELECT Customer_ID, Transaction_Month, Monthly_Inflows,
    lag(Monthly_Inflows) OVER (PARTITION BY Customer_ID ORDER BY Transaction_Month NULLS FIRST) AS Prev_Month_Inflows,
    Monthly_Inflows - lag(Monthly_Inflows) OVER (PARTITION BY Customer_ID ORDER BY Transaction_Month NULLS FIRST)
        AS MoM_Change
FROM monthly_customer_rows ORDER BY Customer_ID NULLS FIRST, Transaction_Month NULLS FIRST
