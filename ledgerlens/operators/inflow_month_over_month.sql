SELECT Transaction_Month, Total_Inflows,
    lag(Total_Inflows) OVER (ORDER BY Transaction_Month NULLS FIRST) AS Prev_Month_Inflows,
    Total_Inflows - lag(Total_Inflows) OVER (ORDER BY Transaction_Month NULLS FIRST) AS MoM_Change
FROM monthly_flow_rows ORDER BY Transaction_Month NULLS FIRST
