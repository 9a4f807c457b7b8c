SELECT table_name, row_count, control_total::DECIMAL(20, 2) AS control_total
FROM (
    SELECT table_name, row_count, if(table_name = 'fact_transactions', gross_sales, NULL) FROM refresh_star_schema
    UNION ALL
    SELECT 'fact_campaign_enrollment', count(*), count(*) FILTER (campaign IN (SELECT campaign FROM campaign_desc))
    FROM fact_campaign_enrollment
    UNION ALL
    SELECT 'dim_promotion', count(*),
        (SELECT coalesce(sum(quantity), 0) FROM tracked_lines WHERE display = '0' AND mailer = '0')
    FROM build_dim_promotion
) AS delivered (table_name, row_count, control_total)
