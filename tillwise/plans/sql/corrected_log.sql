-- The raw log as it would be had the corrections been in it from the start.
SELECT * FROM transaction_data ANTI JOIN winning_updates USING (basket_id, product_id, day_no)
UNION ALL SELECT * EXCLUDE (update_id, issued_at, versions) FROM winning_updates
