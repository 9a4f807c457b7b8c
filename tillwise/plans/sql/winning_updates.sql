-- For each corrected line, the update issued last, and the number of different updates it had.
SELECT *, count(DISTINCT update_id) OVER line AS versions
FROM transaction_updates
WINDOW line AS (PARTITION BY basket_id, product_id, day_no)
QUALIFY row_number() OVER (line ORDER BY issued_at DESC, update_id DESC) = 1
