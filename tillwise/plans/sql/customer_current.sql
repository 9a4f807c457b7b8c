SELECT household_key,
    max(date) AS last_purchase_date,
    (max(max(date)) OVER () - max(date))::INT AS current_lapsed_days,
    CASE
        WHEN current_lapsed_days <= 14 THEN 'Active'
        WHEN current_lapsed_days <= 30 THEN 'At-Risk'
        WHEN current_lapsed_days <= 998 THEN 'Churned'
        ELSE 'Unknown'
    END AS current_status
FROM clean_transactions
GROUP BY household_key
