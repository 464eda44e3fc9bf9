SELECT p.Customer_ID, p.Transactions_Count,
    coalesce(s.inflows, 0)::DECIMAL(28,2) AS Inflows_PLN, coalesce(s.outflows, 0)::DECIMAL(28,2) AS Outflows_PLN,
    coalesce(s.unconverted, 0)::BIGINT AS Unconverted_Count,
    CASE WHEN lower(p.Customer_Status) = 'inactive' AND p.Transactions_Count <= 3 THEN 'High'
        WHEN p.Days_Since_Last_Transaction > 90 OR coalesce(s.outflows, 0) > coalesce(s.inflows, 0) THEN 'Medium'
        ELSE 'Low' END AS Churn_Risk
FROM customer_360 p LEFT JOIN (
    SELECT Customer_ID, sum(pln) FILTER (lower(Direction) = 'in') AS inflows,
        sum(pln) FILTER (lower(Direction) = 'out') AS outflows, count(*) FILTER (rate IS NULL) AS unconverted
    FROM (SELECT a.Customer_ID, t.Direction, CASE WHEN a.Currency_Code = 'PLN' THEN 1 ELSE r.Rate END AS rate,
              CASE WHEN a.Currency_Code = 'PLN' THEN t.Amount_Abs ELSE round(t.Amount_Abs * r.Rate, 2) END AS pln
          FROM clean_transactions t JOIN clean_accounts a USING (Account_ID)
          ASOF LEFT JOIN (SELECT upper(Currency) AS Currency, Rate_Date, arg_max(Rate, Rate_ID) AS Rate
                          FROM bank_exchange_rates GROUP BY ALL) r
              ON r.Currency = a.Currency_Code AND r.Rate_Date <= t.Transaction_Date)
    GROUP BY Customer_ID) s USING (Customer_ID)
