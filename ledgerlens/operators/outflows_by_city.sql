SELECT City_Clean, sum(Total_Outflows) AS Total_Outflows
FROM customer_360 GROUP BY City_Clean ORDER BY Total_Outflows DESC, City_Clean
