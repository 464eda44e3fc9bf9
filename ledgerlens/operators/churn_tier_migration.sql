-- Every tier is derived anew from all transactions up to its reporting day.
SELECT day AS Reporting_Day, before AS From_Tier, tier AS To_Tier, count(*) AS Customers_Count
FROM (SELECT *, lag(tier) OVER (PARTITION BY Customer_ID ORDER BY day) AS before FROM (
    SELECT c.Customer_ID, c.Join_Date, d.day, CASE
        WHEN lower(c.Customer_Status) = 'inactive' AND count(t.Account_ID) <= 3 THEN 'High'
        WHEN date_diff('day', max(t.Transaction_Date), d.day) > 90 OR
             coalesce(sum(CASE WHEN lower(t.Direction) = 'out' THEN t.Amount_Abs END), 0)
             > coalesce(sum(CASE WHEN lower(t.Direction) = 'in' THEN t.Amount_Abs END), 0) THEN 'Medium'
        ELSE 'Low' END AS tier
    FROM clean_customers c
    CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS day) d
    LEFT JOIN (SELECT a.Customer_ID, x.* FROM clean_transactions x JOIN clean_accounts a ON x.Account_ID = a.Account_ID) t
        ON t.Customer_ID = c.Customer_ID AND t.Transaction_Date <= d.day
    GROUP BY c.Customer_ID, c.Join_Date, c.Customer_Status, d.day
))
WHERE before IS NOT NULL AND (Join_Date IS NULL OR Join_Date <= day - INTERVAL 1 MONTH)
GROUP BY ALL
