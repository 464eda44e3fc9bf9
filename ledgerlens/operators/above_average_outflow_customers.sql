SELECT * FROM customer_360
WHERE Total_Outflows * (SELECT count(*) FROM customer_360) > (SELECT sum(Total_Outflows) FROM customer_360)
