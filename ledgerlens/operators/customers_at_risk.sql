SELECT * FROM customer_360 WHERE Churn_Risk = 'High'
