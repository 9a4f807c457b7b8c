SELECT t.*, coalesce(commodity_desc, 'UNKNOWN') AS commodity_desc
FROM transaction_data t
LEFT JOIN product USING (product_id)
