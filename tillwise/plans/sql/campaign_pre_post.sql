SELECT campaign,
    campaign_type,
    count(*) FILTER (cohort = 'Treatment') AS treatment_households,
    count(*) FILTER (cohort = 'Control') AS control_households,
    sum(if(cohort = 'Treatment', pre_sales, 0))::DECIMAL(20, 2) AS treatment_pre,
    sum(if(cohort = 'Treatment', post_sales, 0))::DECIMAL(20, 2) AS treatment_post,
    sum(if(cohort = 'Control', pre_sales, 0))::DECIMAL(20, 2) AS control_pre,
    sum(if(cohort = 'Control', post_sales, 0))::DECIMAL(20, 2) AS control_post
FROM typed_campaigns
LEFT JOIN member_sales USING (campaign, campaign_type)
GROUP BY ALL
