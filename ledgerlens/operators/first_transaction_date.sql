SELECT Account_ID, Transaction_ID, Transaction_Date, Amount_Abs,
    first_value(Transaction_Date) OVER (PARTITION BY Account_ID ORDER BY Transaction_Date NULLS FIRST, Transaction_ID
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS First_Transaction_Date
FROM clean_transactions ORDER BY Account_ID NULLS FIRST, Transaction_Date NULLS FIRST, Transaction_ID
