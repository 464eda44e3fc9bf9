SELECT m.Account_ID, last_day(m.Month) AS Month_End,
    count(*) FILTER (t.Transaction_Month = m.Month) AS Transactions_Count,
    coalesce(sum(t.Signed_Amount) FILTER (t.Transaction_Month = m.Month), 0)::DECIMAL(22,2) AS Month_Change,
    coalesce(sum(t.Signed_Amount), 0)::DECIMAL(22,2) AS Balance_Change
FROM (SELECT Account_ID, unnest(generate_series(min(Transaction_Month), DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS Month
      FROM clean_transactions WHERE Account_ID IS NOT NULL AND Transaction_Date IS NOT NULL GROUP BY Account_ID) m
JOIN clean_transactions t ON t.Account_ID = m.Account_ID AND t.Transaction_Date <= last_day(m.Month)
GROUP BY m.Account_ID, m.Month
