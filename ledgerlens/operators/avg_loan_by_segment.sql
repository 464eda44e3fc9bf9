SELECT c.Customer_Segment,
    CASE WHEN count(l.Loan_Amount) > 0 THEN CAST((2 * sum(CAST(l.Loan_Amount * 100 AS HUGEINT)) * 10000 + count(l.Loan_Amount)) // (2 * count(l.Loan_Amount)) AS DECIMAL(18,0)) * 0.000001 END AS Avg_Loan_Amount
FROM clean_loans l JOIN clean_customers c ON l.Customer_ID = c.Customer_ID
GROUP BY c.Customer_Segment ORDER BY Avg_Loan_Amount DESC, c.Customer_Segment
