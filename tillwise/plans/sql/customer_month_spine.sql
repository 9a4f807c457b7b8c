SELECT household_key,
    unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sales_lines))::DATE
        AS month_start
FROM (SELECT DISTINCT household_key FROM sales_lines)
