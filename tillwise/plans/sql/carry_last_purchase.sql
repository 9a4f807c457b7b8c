SELECT * REPLACE (max(last_purchase_date) OVER (PARTITION BY household_key ORDER BY month_start) AS last_purchase_date)
FROM monthly_activity
