SELECT department, count(DISTINCT basket_id) AS total_baskets FROM sales_lines GROUP BY ALL
