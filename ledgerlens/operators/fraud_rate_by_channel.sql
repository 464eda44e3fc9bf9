SELECT Channel, Transactions_Count, Fraud_Count,
    CASE WHEN Transactions_Count > 0 THEN CAST((2 * (Fraud_Count * 100) * 100 + (Transactions_Count)) // (2 * (Transactions_Count)) AS DECIMAL(18,0)) * 0.01 END AS Fraud_Rate_Pct
FROM (
    SELECT Channel, count(*) AS Transactions_Count, count(*) FILTER (WHERE Is_Fraud_Flag) AS Fraud_Count
    FROM clean_transactions GROUP BY Channel
) ORDER BY Fraud_Rate_Pct DESC, Channel NULLS FIRST
