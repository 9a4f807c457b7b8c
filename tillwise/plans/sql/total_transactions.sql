SELECT store_id, dayname(date) AS day_name, count(*) AS total_transactions FROM sales_lines GROUP BY ALL
