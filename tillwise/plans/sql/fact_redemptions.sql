SELECT *, DATE '2024-01-01' + (day_no - 1) AS date FROM coupon_redempt WHERE date <= DATE '2025-11-30'
