SELECT age_desc,
    income_desc,
    count(*) AS households,
    count(*) FILTER (current_status = 'Active') AS active_households,
    count(*) FILTER (current_status = 'At-Risk') AS at_risk_households,
    count(*) FILTER (current_status = 'Churned') AS churned_households,
    churned_households / households AS churn_rate
FROM customer_current
JOIN dim_household USING (household_key)
GROUP BY CUBE (age_desc, income_desc)
HAVING count(*) > 0
