SELECT 'bank_customers' AS table_name, (SELECT count(*) FROM bank_customers) AS rows_read,
    (SELECT count(*) FROM loaded_customers) AS rows_loaded,
    (SELECT count(*) FROM refused_rows WHERE table_name = 'bank_customers') AS rows_rejected
UNION ALL
SELECT 'bank_accounts' AS table_name, (SELECT count(*) FROM bank_accounts) AS rows_read,
    (SELECT count(*) FROM loaded_accounts) AS rows_loaded,
    (SELECT count(*) FROM refused_rows WHERE table_name = 'bank_accounts') AS rows_rejected
UNION ALL
SELECT 'bank_transactions' AS table_name, (SELECT count(*) FROM bank_transactions) AS rows_read,
    (SELECT count(*) FROM loaded_transactions) AS rows_loaded,
    (SELECT count(*) FROM refused_rows WHERE table_name = 'bank_transactions') AS rows_rejected
UNION ALL
SELECT 'bank_loans' AS table_name, (SELECT count(*) FROM bank_loans) AS rows_read,
    (SELECT count(*) FROM loaded_loans) AS rows_loaded,
    (SELECT count(*) FROM refused_rows WHERE table_name = 'bank_loans') AS rows_rejected
