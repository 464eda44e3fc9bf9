SELECT Channel,
    CASE WHEN count(Amount_Abs) > 0 THEN CAST((2 * sum(CAST(Amount_Abs * 100 AS HUGEINT)) * 10000 + count(Amount_Abs)) // (2 * count(Amount_Abs)) AS DECIMAL(18,0)) * 0.000001 END AS Avg_Transaction_Amount
FROM clean_transactions GROUP BY Channel ORDER BY Avg_Transaction_Amount DESC, Channel NULLS FIRST
