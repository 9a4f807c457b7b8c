SELECT store_id,
    department,
    coalesce(sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY store_id), 0), 0) AS category_sales_share
FROM sales_lines
GROUP BY store_id, department
