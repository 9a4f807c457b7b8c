SELECT campaign_type, age_desc, coalesce(count(redeemed) / nullif(count(sent), 0), 0) AS redemption_rate
FROM coupon_events
LEFT JOIN typed_campaigns USING (campaign)
LEFT JOIN dim_household USING (household_key)
GROUP BY ALL
