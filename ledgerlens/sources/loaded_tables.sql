-- Loaded bank tables and refused raw rows, written for DuckDB over the raw
-- tables bank_customers, bank_accounts, bank_transactions and bank_loans.
-- A row is refused for text over its declared length, for a key shared with a
-- different row, or for a non-null link to a parent that did not load.
cust_flagged AS (
    SELECT *,
        coalesce(length(First_Name) > 50, false) OR coalesce(length(Last_Name) > 50, false)
        OR coalesce(length(Gender) > 1, false) OR coalesce(length(City) > 50, false)
        OR coalesce(length(Customer_Segment) > 20, false) OR coalesce(length(Status) > 20, false)
        AS too_long
    FROM bank_customers
),
cust_conflicts AS (
    SELECT Customer_ID FROM (SELECT DISTINCT * FROM bank_customers) GROUP BY Customer_ID HAVING count(*) > 1
),
loaded_customers AS (
    SELECT DISTINCT Customer_ID, First_Name, Last_Name, Gender, Birth_Date, City, Customer_Segment, Join_Date, Status
    FROM cust_flagged
    WHERE NOT too_long AND Customer_ID NOT IN (SELECT Customer_ID FROM cust_conflicts)
),
acct_flagged AS (
    SELECT *,
        coalesce(length(Account_Type) > 20, false) OR coalesce(length(Currency) > 3, false)
        OR coalesce(length(Account_Status) > 20, false) AS too_long
    FROM bank_accounts
),
acct_conflicts AS (
    SELECT Account_ID FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY Account_ID HAVING count(*) > 1
),
loaded_accounts AS (
    SELECT DISTINCT Account_ID, Customer_ID, Account_Type, Open_Date, Close_Date, Currency, Account_Status
    FROM acct_flagged a
    WHERE NOT too_long AND Account_ID NOT IN (SELECT Account_ID FROM acct_conflicts)
      AND (Customer_ID IS NULL OR EXISTS (SELECT 1 FROM loaded_customers c WHERE c.Customer_ID = a.Customer_ID))
),
txn_flagged AS (
    SELECT *,
        coalesce(length(Transaction_Type) > 30, false) OR coalesce(length(Direction) > 10, false)
        OR coalesce(length(Merchant_Category) > 50, false) OR coalesce(length(Channel) > 20, false)
        OR coalesce(length(City) > 50, false) AS too_long
    FROM bank_transactions
),
txn_conflicts AS (
    SELECT Transaction_ID FROM (SELECT DISTINCT * FROM bank_transactions) GROUP BY Transaction_ID HAVING count(*) > 1
),
loaded_transactions AS (
    SELECT DISTINCT Transaction_ID, Account_ID, Transaction_Date, Transaction_Type, Amount, Direction,
        Merchant_Category, Channel, City, Is_Fraud_Flag
    FROM txn_flagged t
    WHERE NOT too_long AND Transaction_ID NOT IN (SELECT Transaction_ID FROM txn_conflicts)
      AND (Account_ID IS NULL OR EXISTS (SELECT 1 FROM loaded_accounts a WHERE a.Account_ID = t.Account_ID))
),
loan_flagged AS (
    SELECT *,
        coalesce(length(Loan_Type) > 20, false) OR coalesce(length(Loan_Status) > 20, false) AS too_long
    FROM bank_loans
),
loan_conflicts AS (
    SELECT Loan_ID FROM (SELECT DISTINCT * FROM bank_loans) GROUP BY Loan_ID HAVING count(*) > 1
),
loaded_loans AS (
    SELECT DISTINCT Loan_ID, Customer_ID, Loan_Type, Loan_Amount, Interest_Rate, Start_Date, End_Date,
        Loan_Status, Monthly_Installment
    FROM loan_flagged l
    WHERE NOT too_long AND Loan_ID NOT IN (SELECT Loan_ID FROM loan_conflicts)
      AND (Customer_ID IS NULL OR EXISTS (SELECT 1 FROM loaded_customers c WHERE c.Customer_ID = l.Customer_ID))
),
refused_rows AS (
    SELECT 'bank_customers' AS table_name, Customer_ID AS record_key,
        CASE WHEN too_long THEN 'too_long' ELSE 'conflicting_key' END AS reason
    FROM cust_flagged
    WHERE too_long OR Customer_ID IN (SELECT Customer_ID FROM cust_conflicts)
    UNION ALL
    SELECT 'bank_accounts', Account_ID,
        CASE WHEN too_long THEN 'too_long'
             WHEN Account_ID IN (SELECT Account_ID FROM acct_conflicts) THEN 'conflicting_key'
             ELSE 'missing_parent' END
    FROM acct_flagged a
    WHERE too_long OR Account_ID IN (SELECT Account_ID FROM acct_conflicts)
       OR (Customer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_customers c WHERE c.Customer_ID = a.Customer_ID))
    UNION ALL
    SELECT 'bank_transactions', Transaction_ID,
        CASE WHEN too_long THEN 'too_long'
             WHEN Transaction_ID IN (SELECT Transaction_ID FROM txn_conflicts) THEN 'conflicting_key'
             ELSE 'missing_parent' END
    FROM txn_flagged t
    WHERE too_long OR Transaction_ID IN (SELECT Transaction_ID FROM txn_conflicts)
       OR (Account_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_accounts a WHERE a.Account_ID = t.Account_ID))
    UNION ALL
    SELECT 'bank_loans', Loan_ID,
        CASE WHEN too_long THEN 'too_long'
             WHEN Loan_ID IN (SELECT Loan_ID FROM loan_conflicts) THEN 'conflicting_key'
             ELSE 'missing_parent' END
    FROM loan_flagged l
    WHERE too_long OR Loan_ID IN (SELECT Loan_ID FROM loan_conflicts)
       OR (Customer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_customers c WHERE c.Customer_ID = l.Customer_ID))
)
