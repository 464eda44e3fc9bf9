SELECT m.Cohort_Month, date_diff('month', m.Cohort_Month, m.Month)::INT AS Months_Since_Join, m.Cohort_Size,
    count(DISTINCT a.Customer_ID) AS Active_Customers,
    round(100 * count(DISTINCT a.Customer_ID)::DECIMAL(18,4) / m.Cohort_Size, 2)::DECIMAL(5,2) AS Retention_Pct
FROM (SELECT date_trunc('month', Join_Date)::DATE AS Cohort_Month, count(*) AS Cohort_Size,
          unnest(generate_series(date_trunc('month', Join_Date)::DATE, DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS Month
      FROM clean_customers WHERE Join_Date IS NOT NULL GROUP BY date_trunc('month', Join_Date)) m
LEFT JOIN (SELECT c.Customer_ID, date_trunc('month', c.Join_Date)::DATE AS Cohort_Month, t.Transaction_Month AS Month
           FROM clean_customers c JOIN clean_accounts USING (Customer_ID) JOIN clean_transactions t USING (Account_ID)) a
    ON a.Cohort_Month = m.Cohort_Month AND a.Month = m.Month
GROUP BY m.Cohort_Month, m.Month, m.Cohort_Size
