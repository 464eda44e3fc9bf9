SELECT 'vw_clean_customers' AS view_name, count(*) AS row_count FROM clean_customers
UNION ALL
SELECT 'vw_clean_accounts' AS view_name, count(*) AS row_count FROM clean_accounts
UNION ALL
SELECT 'vw_clean_transactions' AS view_name, count(*) AS row_count FROM clean_transactions
UNION ALL
SELECT 'vw_clean_loans' AS view_name, count(*) AS row_count FROM clean_loans
UNION ALL
SELECT 'vw_customer_360' AS view_name, count(*) AS row_count FROM customer_360
UNION ALL
SELECT 'vw_monthly_customer_transactions' AS view_name, count(*) AS row_count FROM monthly_customer_rows
UNION ALL
SELECT 'vw_loan_risk_summary' AS view_name, count(*) AS row_count FROM loan_risk_rows
