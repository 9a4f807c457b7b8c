SELECT date,
    count(*) AS lines,
    count(DISTINCT household_key) AS households,
    count(DISTINCT basket_id) AS baskets,
    count(*) FILTER (sales_value IS NULL) AS null_sales_lines,
    sum(sales)::DECIMAL(20, 2) AS gross_sales
FROM sales_lines
GROUP BY date
