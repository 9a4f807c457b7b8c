SELECT *,
    CASE
        WHEN days_since_last_purchase <= 14 THEN 'Active'
        WHEN days_since_last_purchase <= 30 THEN 'At-Risk'
        ELSE 'Churned'
    END AS lifecycle_stage
FROM (
    SELECT household_key,
        department,
        max(date) AS last_purchase_date,
        ((SELECT max(date) FROM dim_calendar) - max(date))::INT AS days_since_last_purchase
    FROM sales_lines
    GROUP BY household_key, department
)
