SELECT CAST(date_trunc('month', Transaction_Date) AS DATE) AS Transaction_Month,
    sum(CASE WHEN lower(trim(Direction, ' ')) = 'in' THEN abs(Amount) ELSE 0 END) AS Total_Inflows,
    sum(CASE WHEN lower(trim(Direction, ' ')) = 'out' THEN abs(Amount) ELSE 0 END) AS Total_Outflows
FROM (SELECT DISTINCT * FROM bank_transactions)
GROUP BY 1
