SELECT campaign_type,
    campaign,
    count(DISTINCT campaign) AS total_campaigns,
    count(household_key) AS coupons_sent,
    count(coupon_upc) AS coupons_redeemed,
    count(DISTINCT coupon_upc) AS promoted_skus,
    coalesce(coupons_redeemed / nullif(coupons_sent, 0), 0) AS redemption_rate
FROM typed_campaigns
LEFT JOIN (
    SELECT campaign, household_key FROM fact_campaign_enrollment
    UNION ALL BY NAME SELECT campaign, coupon_upc FROM fact_redemptions
) USING (campaign)
GROUP BY ROLLUP (campaign_type, campaign)
HAVING count(*) > 0
