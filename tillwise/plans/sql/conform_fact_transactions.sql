SELECT household_key, basket_id, day_no, date, * EXCLUDE (household_key, basket_id, day_no, date)
FROM (SELECT DISTINCT * FROM clean_transactions)
WHERE quantity IS NOT NULL AND sales_value IS NOT NULL AND coupon_disc IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY basket_id, product_id, day_no) = 1
