-- Clean lines with their month, department and brand, and with null sales as 0.
SELECT c.*,
    coalesce(sales_value, 0) AS sales,
    date_trunc('month', date)::DATE AS month_start,
    coalesce(department, 'UNKNOWN') AS department,
    brand
FROM clean_transactions c
LEFT JOIN product USING (product_id)
