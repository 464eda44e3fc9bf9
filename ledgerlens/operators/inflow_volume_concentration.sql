SELECT n AS Customers_Count, k AS Top_Customers, top_volume AS Top_Volume, total_volume AS Total_Volume,
    CASE WHEN CAST(total_volume * 100 AS HUGEINT) > 0 THEN CAST((2 * (CAST(top_volume * 100 AS HUGEINT) * 100) * 100 + (CAST(total_volume * 100 AS HUGEINT))) // (2 * (CAST(total_volume * 100 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 END AS Top_Share_Pct
FROM (
    SELECT count(*) AS n, (count(*) + 9) // 10 AS k,
        coalesce(sum(volume) FILTER (WHERE position <= (SELECT (count(*) + 9) // 10 FROM clean_customers)), 0)
            AS top_volume,
        coalesce(sum(volume), 0) AS total_volume
    FROM (
        SELECT volume, row_number() OVER (ORDER BY volume DESC) AS position
        FROM (
            SELECT c.Customer_ID, coalesce(sum(t.Amount_Abs), 0) AS volume
            FROM clean_customers c
            LEFT JOIN clean_accounts a ON a.Customer_ID = c.Customer_ID
            LEFT JOIN clean_transactions t ON t.Account_ID = a.Account_ID
            GROUP BY c.Customer_ID
        )
    )
)
