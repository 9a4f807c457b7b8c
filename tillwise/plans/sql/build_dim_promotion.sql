SELECT product_id, store_id, week_no, max(display) AS display, max(mailer) AS mailer
FROM causal_data
WHERE display IS NOT NULL AND mailer IS NOT NULL
GROUP BY ALL
