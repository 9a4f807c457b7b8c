SELECT r.*,
    count(sales) AS matched_lines,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS matched_sales,
    CASE
        WHEN count(c.coupon_upc) = 0 THEN 'unknown_coupon'
        WHEN matched_lines = 0 THEN 'no_purchase'
        ELSE 'matched'
    END AS outcome
FROM (SELECT DISTINCT household_key, date, campaign, coupon_upc FROM fact_redemptions) r
LEFT JOIN (SELECT DISTINCT * FROM coupon) c USING (campaign, coupon_upc)
LEFT JOIN sales_lines USING (household_key, date, product_id)
GROUP BY 1, 2, 3, 4
