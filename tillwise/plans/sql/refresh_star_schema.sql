SELECT table_name, row_count, households, gross_sales::DECIMAL(20, 2) AS gross_sales
FROM (
    SELECT 'fact_transactions', count(*), count(DISTINCT household_key), coalesce(sum(sales), 0) FROM sales_lines
    UNION ALL SELECT 'dim_rfm', count(*), count(*), coalesce(sum(monetary), 0) FROM dim_rfm
    UNION ALL SELECT 'fact_monthly_snapshots', count(*), count(DISTINCT household_key), coalesce(sum(monthly_spend), 0)
        FROM monthly_snapshots
    UNION ALL SELECT 'dim_customer_current', count(*), count(*), NULL FROM customer_current
    UNION ALL SELECT 'dim_household', count(*), count(*), NULL FROM dim_household
    UNION ALL SELECT 'fact_redemptions', count(*), count(DISTINCT household_key), NULL FROM fact_redemptions
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM product
    UNION ALL SELECT 'dim_campaign', count(*), NULL, NULL FROM dim_campaign
    UNION ALL SELECT 'dim_calendar', count(*), NULL, NULL FROM dim_calendar
) AS stored (table_name, row_count, households, gross_sales)
