SELECT t.*,
    DATE '2024-01-01' + (day_no - 1) AS date,
    abs(retail_disc + coupon_disc)::DECIMAL(10, 2) AS total_discount_abs
FROM corrected_log t
LEFT JOIN product USING (product_id)
WHERE regexp_matches(translate(commodity_desc, 'fuelgasoin', 'FUELGASOIN'), 'FUEL|GASOLINE') IS NOT TRUE
    AND (sales_value > 0 AND (quantity < 0 OR sales_value < 0.05 * quantity)) IS NOT TRUE
    AND (quantity > 150) IS NOT TRUE
    AND retail_disc <= 0
    AND date <= DATE '2025-11-30'
