SELECT * FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_accounts a WHERE a.Customer_ID = c.Customer_ID)
