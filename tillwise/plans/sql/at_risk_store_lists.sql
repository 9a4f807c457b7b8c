SELECT store_id, household_key, current_lapsed_days,
    max(date) AS last_store_purchase,
    count(*) AS lines,
    count(DISTINCT basket_id) AS baskets,
    coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS gross_sales,
    coalesce(sum(sales_value) FILTER (date >= (SELECT max(date) - 364 FROM dim_calendar)), 0)::DECIMAL(20, 2)
        AS ltm_sales
FROM at_risk_drillthrough
GROUP BY store_id, household_key, current_lapsed_days
