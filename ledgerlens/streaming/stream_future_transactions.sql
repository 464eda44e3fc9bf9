SELECT Transaction_ID, Account_ID, Transaction_Date, Amount
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE Transaction_Date > DATE '2026-04-01'
