-- The customer profile for DuckDB. Means are rounded half up to 6 places in
-- integer arithmetic on cents: (2 * cents * 10^4 + n) // (2 * n) millionths.
profile_transactions AS (
    SELECT a.Customer_ID, count(*) AS n,
        sum(CASE WHEN lower(t.Direction) = 'in' THEN t.Amount_Abs ELSE 0 END) AS inflows,
        sum(CASE WHEN lower(t.Direction) = 'out' THEN t.Amount_Abs ELSE 0 END) AS outflows,
        sum(CAST(t.Amount_Abs * 100 AS HUGEINT)) AS abs_cents, count(t.Amount_Abs) AS abs_n,
        max(t.Transaction_Date) AS last_date
    FROM clean_transactions t JOIN clean_accounts a ON t.Account_ID = a.Account_ID
    GROUP BY a.Customer_ID
),
profile_loans AS (
    SELECT Customer_ID, count(*) AS loans, sum(Loan_Amount) AS principal,
        sum(CAST(Interest_Rate * 100 AS HUGEINT)) AS rate_cents, count(Interest_Rate) AS rate_n
    FROM clean_loans GROUP BY Customer_ID
),
customer_360 AS (
    SELECT c.Customer_ID, c.First_Name, c.Last_Name, c.Gender, c.City_Clean, c.Customer_Segment,
        c.Customer_Status, c.Age, c.Age_Group, c.Tenure_Months,
        coalesce(t.n, 0) AS Transactions_Count,
        coalesce(t.inflows, 0) AS Total_Inflows,
        coalesce(t.outflows, 0) AS Total_Outflows,
        coalesce(CASE WHEN t.abs_n > 0 THEN
            CAST((2 * t.abs_cents * 10000 + t.abs_n) // (2 * t.abs_n) AS DECIMAL(18,0)) * 0.000001 END, 0)
            AS Avg_Transaction_Amount,
        t.last_date AS Last_Transaction_Date,
        CAST(date_diff('day', t.last_date, DATE '2026-04-01') AS INTEGER) AS Days_Since_Last_Transaction,
        coalesce(l.loans, 0) AS Loans_Count,
        coalesce(l.principal, 0) AS Total_Loan_Amount,
        coalesce(CASE WHEN l.rate_n > 0 THEN
            CAST((2 * l.rate_cents * 10000 + l.rate_n) // (2 * l.rate_n) AS DECIMAL(18,0)) * 0.000001 END, 0)
            AS Avg_Interest_Rate,
        CASE WHEN lower(c.Customer_Status) = 'inactive' AND coalesce(t.n, 0) <= 3 THEN 'High'
             WHEN date_diff('day', t.last_date, DATE '2026-04-01') > 90
                  OR coalesce(t.outflows, 0) > coalesce(t.inflows, 0) THEN 'Medium'
             ELSE 'Low' END AS Churn_Risk
    FROM clean_customers c
    LEFT JOIN profile_transactions t ON t.Customer_ID = c.Customer_ID
    LEFT JOIN profile_loans l ON l.Customer_ID = c.Customer_ID
),
monthly_flow_rows AS (
    SELECT Transaction_Month,
        sum(CASE WHEN lower(Direction) = 'in' THEN Amount_Abs ELSE 0 END) AS Total_Inflows,
        sum(CASE WHEN lower(Direction) = 'out' THEN Amount_Abs ELSE 0 END) AS Total_Outflows
    FROM clean_transactions GROUP BY Transaction_Month
),
monthly_customer_rows AS (
    SELECT a.Customer_ID, t.Transaction_Month, count(*) AS Transactions_Count,
        sum(CASE WHEN lower(t.Direction) = 'in' THEN t.Amount_Abs ELSE 0 END) AS Monthly_Inflows,
        sum(CASE WHEN lower(t.Direction) = 'out' THEN t.Amount_Abs ELSE 0 END) AS Monthly_Outflows
    FROM clean_transactions t JOIN clean_accounts a ON t.Account_ID = a.Account_ID
    GROUP BY a.Customer_ID, t.Transaction_Month
),
loan_risk_rows AS (
    SELECT Customer_ID, Loan_Type, count(*) AS Loans_Count, sum(Loan_Amount) AS Total_Loan_Amount,
        CASE WHEN count(Interest_Rate) > 0 THEN
            CAST((2 * sum(CAST(Interest_Rate * 100 AS HUGEINT)) * 10000 + count(Interest_Rate))
                 // (2 * count(Interest_Rate)) AS DECIMAL(18,0)) * 0.000001 END AS Avg_Interest_Rate
    FROM clean_loans GROUP BY Customer_ID, Loan_Type
)
