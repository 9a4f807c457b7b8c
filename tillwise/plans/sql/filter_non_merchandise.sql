SELECT * FROM transaction_data WHERE (sales_value > 0 AND (quantity < 0 OR sales_value < 0.05 * quantity)) IS NOT TRUE
