SELECT household_key,
    last_purchase_date,
    current_lapsed_days AS days_since_prior,
    if(days_since_prior > 30, 'Churned', 'Active') AS status
FROM customer_current
