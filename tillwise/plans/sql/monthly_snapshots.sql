SELECT s.household_key,
    s.month_start,
    last_day(s.month_start) AS month_end,
    coalesce(sum(sales) FILTER (l.month_start = s.month_start), 0)::DECIMAL(20, 2) AS monthly_spend,
    count(DISTINCT basket_id) FILTER (l.month_start = s.month_start) AS monthly_visits,
    coalesce(sum(sales) FILTER (date >= s.month_start - INTERVAL 2 MONTH), 0)::DECIMAL(20, 2) AS rolling_3m_spend,
    coalesce(month_end - max(date), 999)::INT AS lapsed_days,
    CASE
        WHEN lapsed_days <= 14 THEN 'Active'
        WHEN lapsed_days <= 30 THEN 'At-Risk'
        WHEN lapsed_days <= 998 THEN 'Churned'
        ELSE 'New/Unknown'
    END AS status
FROM customer_month_spine s
LEFT JOIN sales_lines l ON l.household_key = s.household_key AND l.month_start <= s.month_start
GROUP BY s.household_key, s.month_start
