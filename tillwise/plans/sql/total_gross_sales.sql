SELECT year_month, sum(sales)::DECIMAL(20, 2) AS total_gross_sales
FROM sales_lines
JOIN dim_calendar USING (date)
GROUP BY ALL
