-- Cleaned tables for DuckDB, reporting day 2026-04-01. trim(x, ' ') removes
-- ASCII spaces only; month differences count calendar months, days ignored.
clean_customers AS (
    SELECT Customer_ID, trim(First_Name, ' ') AS First_Name, trim(Last_Name, ' ') AS Last_Name,
        upper(Gender) AS Gender, Birth_Date,
        CASE WHEN City IS NULL OR trim(City, ' ') = '' THEN 'Unknown'
             ELSE upper(substring(trim(City, ' '), 1, 1)) || lower(substring(trim(City, ' '), 2)) END AS City_Clean,
        trim(Customer_Segment, ' ') AS Customer_Segment, Join_Date, trim(Status, ' ') AS Customer_Status,
        CAST(year(DATE '2026-04-01') - year(Birth_Date) AS INTEGER) AS Age,
        CAST(12 * (year(DATE '2026-04-01') - year(Join_Date)) + month(DATE '2026-04-01') - month(Join_Date) AS INTEGER)
            AS Tenure_Months,
        CASE WHEN year(DATE '2026-04-01') - year(Birth_Date) < 25 THEN '18-24'
             WHEN year(DATE '2026-04-01') - year(Birth_Date) < 35 THEN '25-34'
             WHEN year(DATE '2026-04-01') - year(Birth_Date) < 45 THEN '35-44'
             WHEN year(DATE '2026-04-01') - year(Birth_Date) < 55 THEN '45-54'
             ELSE '55+' END AS Age_Group
    FROM loaded_customers
),
clean_accounts AS (
    SELECT Account_ID, Customer_ID, trim(Account_Type, ' ') AS Account_Type, Open_Date, Close_Date,
        upper(Currency) AS Currency_Code, trim(Account_Status, ' ') AS Account_Status,
        CAST(12 * (year(coalesce(Close_Date, DATE '2026-04-01')) - year(Open_Date))
             + month(coalesce(Close_Date, DATE '2026-04-01')) - month(Open_Date) AS INTEGER) AS Account_Age_Months
    FROM loaded_accounts
),
clean_transactions AS (
    SELECT Transaction_ID, Account_ID, Transaction_Date,
        CAST(date_trunc('month', Transaction_Date) AS DATE) AS Transaction_Month,
        CAST(year(Transaction_Date) AS INTEGER) AS Transaction_Year,
        CAST(month(Transaction_Date) AS INTEGER) AS Transaction_Month_Number,
        trim(Transaction_Type, ' ') AS Transaction_Type, trim(Direction, ' ') AS Direction,
        trim(Merchant_Category, ' ') AS Merchant_Category, trim(Channel, ' ') AS Channel,
        CASE WHEN City IS NULL OR trim(City, ' ') = '' THEN 'Unknown'
             ELSE upper(substring(trim(City, ' '), 1, 1)) || lower(substring(trim(City, ' '), 2)) END AS City_Clean,
        Is_Fraud_Flag, Amount, abs(Amount) AS Amount_Abs,
        CASE WHEN lower(trim(Direction, ' ')) = 'out' THEN -Amount ELSE Amount END AS Signed_Amount
    FROM loaded_transactions
),
clean_loans AS (
    SELECT Loan_ID, Customer_ID, trim(Loan_Type, ' ') AS Loan_Type, Loan_Amount, Interest_Rate, Start_Date, End_Date,
        trim(Loan_Status, ' ') AS Loan_Status, Monthly_Installment,
        CAST(12 * (year(coalesce(End_Date, DATE '2026-04-01')) - year(Start_Date))
             + month(coalesce(End_Date, DATE '2026-04-01')) - month(Start_Date) AS INTEGER) AS Loan_Age_Months
    FROM loaded_loans
)
