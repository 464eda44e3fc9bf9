SELECT Loan_Type, count(*) AS Loans_Count, sum(Loan_Amount) AS Total_Loan_Amount,
    CASE WHEN count(Interest_Rate) > 0 THEN CAST((2 * sum(CAST(Interest_Rate * 100 AS HUGEINT)) * 10000 + count(Interest_Rate)) // (2 * count(Interest_Rate)) AS DECIMAL(18,0)) * 0.000001 END AS Avg_Interest_Rate
FROM clean_loans GROUP BY Loan_Type ORDER BY Loans_Count DESC, Loan_Type NULLS FIRST
