SELECT month_start,
    store_id,
    department,
    sum(sales)::DECIMAL(20, 2) AS gross_sales,
    count(*) AS transactions,
    count(DISTINCT basket_id) AS baskets,
    gross_sales / baskets AS average_order_value
FROM sales_lines
GROUP BY CUBE (month_start, store_id, department)
HAVING count(*) > 0
