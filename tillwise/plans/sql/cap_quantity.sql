SELECT * FROM transaction_data WHERE quantity <= 150 OR quantity IS NULL
