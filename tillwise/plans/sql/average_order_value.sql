SELECT income_desc, sum(sales) / count(DISTINCT basket_id) AS average_order_value
FROM sales_lines
JOIN dim_household USING (household_key)
GROUP BY ALL
