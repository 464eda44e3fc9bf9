SELECT Customer_ID, list_sort(list(DISTINCT Currency_Code) FILTER (WHERE Currency_Code IS NOT NULL))
    AS Currencies, count(*) AS Accounts_Count
FROM clean_accounts WHERE Customer_ID IS NOT NULL
GROUP BY Customer_ID HAVING count(DISTINCT Currency_Code) >= 2
