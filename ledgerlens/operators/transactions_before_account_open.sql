SELECT t.Transaction_ID, t.Account_ID, t.Transaction_Date, a.Open_Date,
    CAST(date_diff('day', t.Transaction_Date, a.Open_Date) AS INTEGER) AS Days_Before_Open
FROM clean_transactions t JOIN clean_accounts a ON t.Account_ID = a.Account_ID
WHERE t.Transaction_Date < a.Open_Date
