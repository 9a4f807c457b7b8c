SELECT c.*, last_purchase_date, current_lapsed_days
FROM clean_transactions c
JOIN customer_current USING (household_key)
WHERE current_status = 'At-Risk'
