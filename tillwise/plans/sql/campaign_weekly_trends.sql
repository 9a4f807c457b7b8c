SELECT campaign,
    cohort,
    relative_week,
    count(DISTINCT m.household_key) AS households,
    count(DISTINCT l.household_key) AS shoppers,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS gross_sales,
    gross_sales / households AS sales_per_household
FROM (SELECT *, unnest(generate_series(-8, 11))::INT AS relative_week FROM campaign_cohorts) m
JOIN campaign_desc USING (campaign)
LEFT JOIN sales_lines l
    ON l.household_key = m.household_key
    AND l.day_no BETWEEN start_day + 7 * relative_week AND start_day + 7 * relative_week + 6
GROUP BY 1, 2, 3
