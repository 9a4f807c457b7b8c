SELECT * FROM transaction_data WHERE retail_disc <= 0
