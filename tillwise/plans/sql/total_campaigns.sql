SELECT campaign_type, total_campaigns, coupons_sent
FROM campaign_redemption_rates
WHERE campaign_type IS NOT NULL AND campaign IS NULL
