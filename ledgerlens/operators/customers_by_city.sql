SELECT City_Clean, count(*) AS Customers_Count FROM clean_customers
GROUP BY City_Clean ORDER BY Customers_Count DESC, City_Clean
