SELECT 'dim_calendar' AS table_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM dim_calendar
UNION ALL SELECT 'dim_household', count(*), NULL, NULL FROM dim_household
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM product
UNION ALL SELECT 'dim_campaign', count(*), min(start_date), max(end_date) FROM dim_campaign
UNION ALL SELECT 'fact_redemptions', count(*), min(date), max(date) FROM fact_redemptions
