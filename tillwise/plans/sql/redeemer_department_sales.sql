-- What each listed campaign's redeemers spent per department in the 30 days before and after it.
SELECT campaign,
    department,
    sum(if(start_date - date BETWEEN 1 AND 30, sales, 0))::DECIMAL(20, 2) AS redeemer_sales_pre,
    sum(if(date - end_date BETWEEN 1 AND 30, sales, 0))::DECIMAL(20, 2) AS redeemer_sales_post
FROM (SELECT DISTINCT campaign, household_key FROM fact_redemptions)
JOIN dim_campaign USING (campaign)
JOIN sales_lines USING (household_key)
WHERE start_date - date BETWEEN 1 AND 30 OR date - end_date BETWEEN 1 AND 30
GROUP BY ALL
