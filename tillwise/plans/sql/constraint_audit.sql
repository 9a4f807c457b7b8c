WITH audited (table_name, key, has_null) AS (
    SELECT 'fact_transactions', [basket_id, product_id, day_no],
        quantity + sales_value + retail_disc + coupon_disc IS NULL FROM clean_transactions
    UNION ALL SELECT 'fact_redemptions', [household_key, coupon_upc, day_no], campaign IS NULL FROM fact_redemptions
    UNION ALL SELECT 'dim_household', [household_key], false FROM dim_household
    UNION ALL SELECT 'dim_product', [product_id], department IS NULL OR commodity_desc IS NULL FROM dim_product
    UNION ALL SELECT 'dim_campaign', [campaign], campaign_type_label IS NULL FROM dim_campaign
    UNION ALL SELECT 'dim_calendar', [day_no], false FROM dim_calendar
), keys AS (
    SELECT table_name, count(*) AS held_by, count(*) FILTER (has_null) AS incomplete
    FROM audited
    GROUP BY table_name, key
), names (table_name) AS (
    VALUES ('fact_transactions'), ('fact_redemptions'), ('dim_household'), ('dim_product'), ('dim_campaign'),
        ('dim_calendar')
)
SELECT table_name,
    coalesce(sum(held_by), 0)::BIGINT AS row_count,
    count(*) FILTER (held_by > 1) AS repeated_keys,
    row_count - count(held_by) AS surplus_rows,
    coalesce(sum(incomplete), 0)::BIGINT AS null_rows
FROM names
LEFT JOIN keys USING (table_name)
GROUP BY table_name
