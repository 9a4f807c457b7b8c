SELECT * FROM customer_current
