SELECT 'bank_accounts' AS child_table, Account_ID AS child_key, 'bank_customers' AS parent_table, Customer_ID AS missing_key
FROM bank_accounts x WHERE Customer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.Customer_ID = x.Customer_ID)
UNION ALL
SELECT 'bank_transactions' AS child_table, Transaction_ID AS child_key, 'bank_accounts' AS parent_table, Account_ID AS missing_key
FROM bank_transactions x WHERE Account_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_accounts y WHERE y.Account_ID = x.Account_ID)
UNION ALL
SELECT 'bank_loans' AS child_table, Loan_ID AS child_key, 'bank_customers' AS parent_table, Customer_ID AS missing_key
FROM bank_loans x WHERE Customer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_customers y WHERE y.Customer_ID = x.Customer_ID)
