SELECT i.Customer_ID, i.Active_Loans, i.Monthly_Instalments, coalesce(r.inflows, 0) AS Recent_Inflows,
    CASE WHEN coalesce(r.inflows, 0) > 0 THEN
        CAST((2 * CAST(i.Monthly_Instalments * 100 AS HUGEINT) * 100 * 12 * 100 + CAST(r.inflows * 100 AS HUGEINT))
             // (2 * CAST(r.inflows * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 END AS Burden_Pct
FROM (
    SELECT Customer_ID, count(*) AS Active_Loans, sum(Monthly_Installment) AS Monthly_Instalments
    FROM clean_loans WHERE lower(Loan_Status) = 'active' AND Customer_ID IS NOT NULL GROUP BY Customer_ID
) i
LEFT JOIN (
    SELECT a.Customer_ID, sum(CASE WHEN lower(t.Direction) = 'in' THEN t.Amount_Abs ELSE 0 END) AS inflows
    FROM clean_transactions t JOIN clean_accounts a ON t.Account_ID = a.Account_ID
    WHERE t.Transaction_Date >= DATE '2025-04-01' AND t.Transaction_Date < DATE '2026-04-01'
    GROUP BY a.Customer_ID
) r ON r.Customer_ID = i.Customer_ID
