SELECT 'bank_customers' AS table_name, Customer_ID AS key_value, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM bank_customers GROUP BY ALL)
GROUP BY Customer_ID HAVING sum(copies) > 1 OR Customer_ID IS NULL
UNION ALL
SELECT 'bank_accounts' AS table_name, Account_ID AS key_value, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM bank_accounts GROUP BY ALL)
GROUP BY Account_ID HAVING sum(copies) > 1 OR Account_ID IS NULL
UNION ALL
SELECT 'bank_transactions' AS table_name, Transaction_ID AS key_value, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM bank_transactions GROUP BY ALL)
GROUP BY Transaction_ID HAVING sum(copies) > 1 OR Transaction_ID IS NULL
UNION ALL
SELECT 'bank_loans' AS table_name, Loan_ID AS key_value, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM bank_loans GROUP BY ALL)
GROUP BY Loan_ID HAVING sum(copies) > 1 OR Loan_ID IS NULL
