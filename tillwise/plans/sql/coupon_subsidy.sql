WITH couponed AS (
    SELECT campaign, -coalesce(coupon_disc, 0) AS discount,
        EXISTS (
            SELECT 1 FROM sales_lines earlier
            WHERE earlier.household_key = sold.household_key AND earlier.product_id = sold.product_id
                AND earlier.day_no BETWEEN start_day - 30 AND start_day - 1 AND earlier.day_no < sold.day_no
        ) AS habitual
    FROM sales_lines sold
    JOIN (
        SELECT DISTINCT household_key, day_no, campaign, product_id
        FROM fact_redemptions JOIN coupon USING (campaign, coupon_upc)
    ) AS covered USING (household_key, day_no, product_id)
    JOIN campaign_desc USING (campaign)
)
SELECT campaign,
    count(discount) AS coupon_lines,
    count(*) FILTER (habitual) AS habitual_lines,
    coalesce(sum(discount), 0)::DECIMAL(20, 2) AS coupon_discount,
    coalesce(sum(discount) FILTER (habitual), 0)::DECIMAL(20, 2) AS habitual_discount,
    coalesce(habitual_discount::DOUBLE / nullif(coupon_discount, 0), 0) AS subsidy_share
FROM campaign_desc
LEFT JOIN couponed USING (campaign)
GROUP BY campaign
