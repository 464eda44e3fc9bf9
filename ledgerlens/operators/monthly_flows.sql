SELECT Transaction_Month, Total_Inflows, Total_Outflows FROM monthly_flow_rows ORDER BY Transaction_Month NULLS FIRST
