SELECT household_key, last_purchase_date, frequency, monetary, current_lapsed_days, current_status
FROM customer_current
JOIN rfm_metrics USING (household_key)
