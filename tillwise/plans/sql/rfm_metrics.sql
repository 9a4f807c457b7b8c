SELECT household_key,
    (max(max(date)) OVER () - max(date))::INT AS recency_days,
    count(DISTINCT basket_id) AS frequency,
    sum(sales)::DECIMAL(20, 2) AS monetary
FROM sales_lines
GROUP BY household_key
