SELECT Transaction_Month, Total_Inflows AS Inflows, Total_Outflows AS Outflows FROM monthly_flow_rows
