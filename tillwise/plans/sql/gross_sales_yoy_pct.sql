-- Months without lines on their own dates or on those a year earlier are not listed.
SELECT month_start, coalesce(sum(yoy_change) / nullif(sum(prior_sales), 0), 0) AS gross_sales_yoy_pct
FROM gross_sales_yoy
WHERE month_start IN (
    SELECT month_start FROM sales_lines
    UNION SELECT month_start + INTERVAL 1 YEAR FROM sales_lines
    WHERE date + INTERVAL 1 YEAR <= (SELECT max(date) FROM dim_calendar)
)
GROUP BY ALL
