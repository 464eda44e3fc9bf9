SELECT * FROM clean_transactions WHERE Transaction_Date > DATE '2026-04-01'
