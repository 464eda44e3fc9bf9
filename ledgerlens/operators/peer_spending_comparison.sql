SELECT Customer_ID, Category, Spent, count(*) OVER peers AS Peers_Count, median(CAST(Spent AS DECIMAL(24,3))) OVER peers AS Peer_Median
FROM (SELECT c.Customer_ID, c.Age_Group, lower(c.Customer_Segment) AS segment, lower(t.Merchant_Category) AS Category,
          coalesce(sum(t.Amount_Abs), 0) AS Spent
      FROM clean_transactions t JOIN clean_accounts a ON a.Account_ID = t.Account_ID JOIN clean_customers c ON c.Customer_ID = a.Customer_ID
      WHERE t.Transaction_Date >= DATE '2025-04-01' AND t.Transaction_Date < DATE '2026-04-01' AND lower(t.Direction) = 'out'
      GROUP BY ALL)
WINDOW peers AS (PARTITION BY Age_Group, segment, Category)
