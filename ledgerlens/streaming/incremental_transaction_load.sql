SELECT * FROM loaded_transactions
