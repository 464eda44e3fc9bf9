SELECT * FROM clean_customers WHERE Join_Date > DATE '2026-04-01'
