SELECT t.Transaction_ID, g.Original_Transaction_ID, t.Account_ID, t.Transaction_Date, t.Amount
FROM loaded_transactions t
JOIN (
    SELECT Account_ID, Transaction_Date, Transaction_Type, Amount, Direction, Merchant_Category, Channel, City,
        Is_Fraud_Flag, min(Transaction_ID) AS Original_Transaction_ID, count(*) AS copies
    FROM loaded_transactions
    GROUP BY Account_ID, Transaction_Date, Transaction_Type, Amount, Direction, Merchant_Category, Channel, City,
        Is_Fraud_Flag
) g
  ON t.Account_ID IS NOT DISTINCT FROM g.Account_ID AND t.Transaction_Date IS NOT DISTINCT FROM g.Transaction_Date
 AND t.Transaction_Type IS NOT DISTINCT FROM g.Transaction_Type AND t.Amount IS NOT DISTINCT FROM g.Amount
 AND t.Direction IS NOT DISTINCT FROM g.Direction AND t.Merchant_Category IS NOT DISTINCT FROM g.Merchant_Category
 AND t.Channel IS NOT DISTINCT FROM g.Channel AND t.City IS NOT DISTINCT FROM g.City
 AND t.Is_Fraud_Flag IS NOT DISTINCT FROM g.Is_Fraud_Flag
WHERE g.copies > 1 AND t.Transaction_ID <> g.Original_Transaction_ID
