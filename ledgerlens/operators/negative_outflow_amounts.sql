SELECT Transaction_ID, Account_ID, Transaction_Date, Amount, Signed_Amount
FROM clean_transactions WHERE lower(Direction) = 'out' AND Amount < 0
