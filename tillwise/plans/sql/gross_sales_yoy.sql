WITH months AS (
    SELECT store_id,
        date_trunc('month', date)::DATE AS month_start,
        strftime(min(date), '%b %-d, %Y') || ' - ' || strftime(max(date), '%b %-d, %Y') AS date_range,
        sum(gross_sales)::DECIMAL(20, 2) AS gross_sales,
        day(min(date)) AS first_day,
        if(count(*) = day(last_day(min(date))), 31, day(max(date))) AS final_day
    FROM gross_sales_ltm
    GROUP BY 1, 2
)
SELECT m.store_id,
    m.month_start,
    date_range,
    gross_sales,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS prior_sales,
    (gross_sales - prior_sales)::DECIMAL(20, 2) AS yoy_change,
    coalesce(yoy_change / nullif(prior_sales, 0), 0) AS yoy_ratio
FROM months m
LEFT JOIN sales_lines l
    ON l.store_id = m.store_id
    AND l.month_start = m.month_start - INTERVAL 1 YEAR
    AND day(l.date) BETWEEN first_day AND final_day
GROUP BY 1, 2, 3, 4
