SELECT household_key,
    month_start,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS monthly_spend,
    count(DISTINCT basket_id) AS monthly_visits,
    max(date) AS last_purchase_date
FROM customer_month_spine
LEFT JOIN sales_lines USING (household_key, month_start)
GROUP BY ALL
