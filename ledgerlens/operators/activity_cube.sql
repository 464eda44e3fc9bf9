SELECT concat_ws(',', CASE WHEN grouping(Transaction_Month) = 0 THEN 'Transaction_Month' END,
        CASE WHEN grouping(Customer_Segment) = 0 THEN 'Customer_Segment' END,
        CASE WHEN grouping(City_Clean) = 0 THEN 'City_Clean' END, CASE WHEN grouping(Channel) = 0 THEN 'Channel' END) AS Grouped_By,
    Transaction_Month, Customer_Segment, City_Clean, Channel, count(*) AS Transactions_Count,
    count(DISTINCT Customer_ID) AS Active_Customers,
    coalesce(sum(Amount_Abs) FILTER (lower(Direction) = 'in'), 0) AS Total_Inflows,
    coalesce(sum(Amount_Abs) FILTER (lower(Direction) = 'out'), 0) AS Total_Outflows,
    count(*) FILTER (Is_Fraud_Flag) AS Fraud_Count
FROM (SELECT c.Customer_ID, c.Customer_Segment, c.City_Clean, t.Transaction_Month, t.Channel, t.Amount_Abs, t.Direction, t.Is_Fraud_Flag
      FROM clean_transactions t JOIN clean_accounts a ON a.Account_ID = t.Account_ID JOIN clean_customers c ON c.Customer_ID = a.Customer_ID)
GROUP BY CUBE (Transaction_Month, Customer_Segment, City_Clean, Channel)
