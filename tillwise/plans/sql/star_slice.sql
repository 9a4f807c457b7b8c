SELECT department,
    age_desc,
    rfm_segment,
    count(*) AS transactions,
    sum(sales)::DECIMAL(20, 2) AS gross_sales,
    count(DISTINCT basket_id) AS baskets,
    count(DISTINCT household_key) AS households
FROM sales_lines
JOIN customer_current USING (household_key)
JOIN dim_household USING (household_key)
JOIN dim_rfm USING (household_key)
WHERE year(date) = 2025 AND isodow(date) >= 6 AND brand = 'Private' AND current_status IN ('Active', 'At-Risk')
GROUP BY ALL
