SELECT Transaction_ID, Account_ID, Transaction_Date, Transaction_Month, Transaction_Year,
    Transaction_Month_Number, Transaction_Type, Direction, Merchant_Category, Channel, City_Clean, Is_Fraud_Flag,
    Amount, Amount_Abs, Signed_Amount, CAST(1 AS INTEGER) AS rn
FROM (
    SELECT *, row_number() OVER (PARTITION BY Account_ID
                                 ORDER BY Transaction_Date DESC NULLS LAST, Transaction_ID DESC) AS position
    FROM clean_transactions
) WHERE position = 1 ORDER BY Account_ID NULLS FIRST
