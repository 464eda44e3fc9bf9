SELECT Account_ID, count(*) AS Transactions_Count,
    sum(CASE WHEN lower(trim(Direction, ' ')) = 'out' THEN -Amount ELSE Amount END) AS Balance_Change,
    min(Transaction_Date) AS First_Transaction_Date, max(Transaction_Date) AS Last_Transaction_Date
FROM (SELECT DISTINCT * FROM bank_transactions)
GROUP BY Account_ID
