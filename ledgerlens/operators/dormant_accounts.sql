SELECT a.Account_ID, a.Customer_ID, a.Account_Type, a.Open_Date, l.last_date AS Last_Transaction_Date,
    CAST(date_diff('day', l.last_date, DATE '2026-04-01') AS INTEGER) AS Days_Since_Last_Transaction
FROM clean_accounts a
LEFT JOIN (SELECT Account_ID, max(Transaction_Date) AS last_date FROM clean_transactions
           WHERE Account_ID IS NOT NULL GROUP BY Account_ID) l ON l.Account_ID = a.Account_ID
WHERE a.Close_Date IS NULL AND lower(a.Account_Status) = 'open'
  AND (l.last_date IS NULL OR date_diff('day', l.last_date, DATE '2026-04-01') > 180)
