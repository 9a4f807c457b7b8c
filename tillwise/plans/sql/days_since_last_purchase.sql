SELECT product_id, ((SELECT max(date) FROM dim_calendar) - max(date))::INT AS days_since_last_purchase
FROM sales_lines
GROUP BY product_id
