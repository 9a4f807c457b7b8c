WITH growth AS (
    SELECT campaign_type, window_days, cohort,
           coalesce(sum(sales) FILTER (start_date - date BETWEEN 1 AND window_days), 0) AS pre,
           coalesce(sum(sales) FILTER (date - end_date BETWEEN 1 AND window_days), 0) AS post,
           (post - pre)::DOUBLE / nullif(pre, 0) AS lift
    FROM (SELECT *, unnest([15, 30, 60, 90]) AS window_days FROM typed_campaigns)
    LEFT JOIN campaign_cohorts USING (campaign)
    LEFT JOIN sales_lines USING (household_key)
    GROUP BY campaign_type, window_days, cohort
)
SELECT campaign_type, window_days,
       coalesce(max(lift) FILTER (cohort = 'Treatment'), 0) AS redeemer_lift,
       coalesce(max(lift) FILTER (cohort = 'Control'), 0) AS control_lift,
       redeemer_lift - control_lift AS net_lift
FROM growth
GROUP BY campaign_type, window_days
