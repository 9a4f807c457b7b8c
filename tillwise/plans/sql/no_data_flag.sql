SELECT department,
    year_month,
    CASE WHEN sum(sales_value) IS NULL THEN 'No data for selected filters' END AS no_data_flag
FROM (
    SELECT coalesce(department, 'UNKNOWN') AS department,
        unnest((SELECT list(DISTINCT year_month) FROM dim_calendar)) AS year_month
    FROM product
    UNION ALL BY NAME SELECT department, strftime(date, '%Y-%m') AS year_month, sales_value FROM sales_lines
)
GROUP BY ALL
