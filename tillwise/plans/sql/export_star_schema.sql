SELECT table_name, row_count, column_count
FROM publish_report_model
JOIN (
    VALUES ('fact_transactions', 14), ('fact_redemptions', 5), ('fact_monthly_snapshots', 8), ('dim_household', 8),
        ('dim_product', 6), ('dim_campaign', 8), ('dim_calendar', 14), ('dim_rfm', 10), ('dim_customer_current', 4),
        ('fact_campaign_enrollment', 3), ('dim_promotion', 5)
) AS widths (table_name, column_count) USING (table_name)
