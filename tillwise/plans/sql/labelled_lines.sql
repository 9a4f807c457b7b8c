-- Every raw line with its date, its total discount and the first cleaning rule that it fails.
SELECT t.*,
    DATE '2024-01-01' + (day_no - 1) AS date,
    abs(retail_disc + coupon_disc)::DECIMAL(10, 2) AS total_discount_abs,
    CASE
        WHEN regexp_matches(translate(commodity_desc, 'fuelgasoin', 'FUELGASOIN'), 'FUEL|GASOLINE') THEN 'fuel'
        WHEN sales_value > 0 AND (quantity < 0 OR sales_value < 0.05 * quantity) THEN 'points'
        WHEN quantity > 150 THEN 'over_cap'
        WHEN retail_disc > 0 OR retail_disc IS NULL THEN 'discount'
        WHEN date > DATE '2025-11-30' THEN 'after_cutoff'
    END AS reject_reason
FROM transaction_data t
LEFT JOIN product USING (product_id)
