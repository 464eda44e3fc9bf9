SELECT Account_ID, Transaction_Date, Transaction_ID, Signed_Amount,
    sum(Signed_Amount) OVER (PARTITION BY Account_ID ORDER BY Transaction_Date NULLS FIRST, Transaction_ID
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Running_Balance_Change
FROM clean_transactions ORDER BY Account_ID NULLS FIRST, Transaction_Date NULLS FIRST, Transaction_ID
