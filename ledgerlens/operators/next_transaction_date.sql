SELECT Account_ID, Transaction_ID, Transaction_Date,
    lead(Transaction_Date) OVER (PARTITION BY Account_ID ORDER BY Transaction_Date NULLS FIRST, Transaction_ID)
        AS Next_Transaction_Date
FROM clean_transactions ORDER BY Account_ID NULLS FIRST, Transaction_Date NULLS FIRST, Transaction_ID
