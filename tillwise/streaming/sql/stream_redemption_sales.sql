SELECT r.*, count(sales) AS lines, coalesce(sum(sales), 0)::DECIMAL(20, 2) AS gross_sales
FROM (SELECT household_key, date, campaign, count(*) AS coupons_redeemed FROM fact_redemptions GROUP BY ALL) r
LEFT JOIN sales_lines USING (household_key, date)
GROUP BY ALL
