SELECT * EXCLUDE (date) FROM day_to_date WHERE date <= DATE '2025-11-30'
