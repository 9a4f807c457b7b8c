WITH cases AS (
    SELECT campaign, household_key,
        start_day - 1 - max(day_no) FILTER (day_no < start_day) AS recency,
        count(*) FILTER (day_no BETWEEN start_day AND end_day) AS lines,
        sum(sales) FILTER (day_no BETWEEN start_day AND end_day) AS spend
    FROM campaign_desc
    JOIN sales_lines ON day_no <= greatest(start_day, end_day)
    GROUP BY campaign, household_key, start_day
)
SELECT campaign,
    CASE WHEN recency <= 7 THEN 5 WHEN recency <= 14 THEN 4 WHEN recency <= 30 THEN 3
        WHEN recency <= 60 THEN 2 ELSE 1 END AS r_score,
    e.household_key IS NOT NULL AS enrolled,
    count(*) AS households,
    count(*) FILTER (lines > 0) AS returned_households,
    coalesce(sum(spend), 0)::DECIMAL(20, 2) AS gross_sales,
    returned_households / households AS return_rate
FROM cases
LEFT JOIN fact_campaign_enrollment e USING (campaign, household_key)
WHERE recency IS NOT NULL
GROUP BY 1, 2, 3
