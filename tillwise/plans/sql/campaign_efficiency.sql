SELECT campaign, campaign_type,
       coalesce(promoted_skus, 0) AS promoted_skus,
       coalesce((treatment_post - treatment_pre)::DOUBLE / nullif(treatment_pre, 0), 0)
           - coalesce((control_post - control_pre)::DOUBLE / nullif(control_pre, 0), 0) AS net_lift,
       net_lift * treatment_pre::DOUBLE AS incremental_sales,
       coalesce(incremental_sales / promoted_skus, 0) AS sales_per_sku
FROM campaign_pre_post
LEFT JOIN promoted_skus codes USING (campaign)
