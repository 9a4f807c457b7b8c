SELECT product_id,
    year,
    sum(sales_value)::DECIMAL(20, 2) AS gross_sales,
    CASE WHEN gross_sales IS NULL THEN 'No data for selected filters' END AS message
FROM (SELECT product_id, unnest((SELECT list(DISTINCT year) FROM dim_calendar)) AS year FROM product)
LEFT JOIN (SELECT *, year(date) AS year FROM clean_transactions) USING (product_id, year)
GROUP BY product_id, year
