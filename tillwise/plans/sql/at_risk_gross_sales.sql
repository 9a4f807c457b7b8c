SELECT (SELECT max(date) FROM dim_calendar) AS as_of_date,
    count(DISTINCT household_key) AS at_risk_households,
    coalesce(sum(sales_value) FILTER (date >= (SELECT max(date) - 364 FROM dim_calendar)), 0)::DECIMAL(20, 2)
        AS at_risk_sales
FROM at_risk_drillthrough
