SELECT campaign, count(DISTINCT coupon_upc) AS promoted_skus FROM fact_redemptions GROUP BY campaign
