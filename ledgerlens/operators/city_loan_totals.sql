SELECT c.City_Clean, count(DISTINCT c.Customer_ID) AS Customers_Count,
    sum(coalesce(l.Loan_Amount, 0)) AS Total_Loan_Amount
FROM clean_customers c LEFT JOIN clean_loans l ON l.Customer_ID = c.Customer_ID
GROUP BY c.City_Clean ORDER BY Total_Loan_Amount DESC, Customers_Count DESC, c.City_Clean
