-- Every cohort member's sales in the 30 days before its campaign's start and after its end.
SELECT campaign,
    campaign_type,
    household_key,
    cohort,
    coalesce(sum(sales) FILTER (start_date - date BETWEEN 1 AND 30), 0)::DECIMAL(20, 2) AS pre_sales,
    coalesce(sum(sales) FILTER (date - end_date BETWEEN 1 AND 30), 0)::DECIMAL(20, 2) AS post_sales
FROM campaign_cohorts
JOIN typed_campaigns USING (campaign)
LEFT JOIN sales_lines USING (household_key)
GROUP BY ALL
