SELECT Transaction_Month, Total_Inflows AS Inflows, Total_Outflows AS Outflows,
    Total_Inflows - Total_Outflows AS Net_Flow
FROM monthly_flow_rows ORDER BY Transaction_Month NULLS FIRST
