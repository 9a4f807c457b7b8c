SELECT count(*) FILTER (retail_positive) AS positive_retail_rows,
    count(*) FILTER (coupon_positive) AS positive_coupon_rows,
    count(*) AS positive_either_rows
FROM discount_anomaly_rows
