SELECT store_id,
    date,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS gross_sales,
    sum(gross_sales) OVER (PARTITION BY store_id ORDER BY date ROWS 364 PRECEDING)::DECIMAL(20, 2) AS ltm_sales
FROM (SELECT store_id, unnest((SELECT list(date) FROM dim_calendar)) AS date FROM sales_lines GROUP BY store_id)
LEFT JOIN sales_lines USING (store_id, date)
GROUP BY store_id, date
