SELECT household_key,
    count(*) AS intervals,
    quantile_cont(days_between, 0.25) AS p25,
    quantile_cont(days_between, 0.5) AS p50,
    quantile_cont(days_between, 0.75) AS p75,
    p75 + 1.5 * (p75 - p25) AS upper_fence,
    current_lapsed_days AS lapsed_days,
    lapsed_days > upper_fence AS overdue
FROM purchase_intervals
JOIN customer_current USING (household_key)
GROUP BY household_key, current_lapsed_days
