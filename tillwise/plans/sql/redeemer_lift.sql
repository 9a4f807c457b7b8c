WITH spans AS (
    SELECT campaign_type,
        campaign,
        min(start_date) AS start_date,
        max(end_date) AS end_date,
        unnest(list(DISTINCT household_key)) AS household_key
    FROM typed_campaigns
    LEFT JOIN fact_redemptions USING (campaign)
    GROUP BY GROUPING SETS ((campaign_type, campaign), (campaign_type))
)
SELECT campaign_type,
    campaign,
    start_date,
    end_date,
    count(DISTINCT household_key) AS redeemers,
    sum(if(start_date - date BETWEEN 1 AND 30, sales, 0))::DECIMAL(20, 2) AS pre_sales,
    sum(if(date - end_date BETWEEN 1 AND 30, sales, 0))::DECIMAL(20, 2) AS post_sales,
    coalesce((post_sales - pre_sales) / nullif(pre_sales, 0), 0) AS lift
FROM spans
LEFT JOIN sales_lines USING (household_key)
GROUP BY 1, 2, 3, 4
