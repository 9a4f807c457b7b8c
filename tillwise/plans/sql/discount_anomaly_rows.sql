SELECT *, coalesce(retail_disc > 0, false) AS retail_positive, coalesce(coupon_disc > 0, false) AS coupon_positive
FROM transaction_data
WHERE retail_positive OR coupon_positive
