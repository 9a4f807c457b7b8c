-- One row per coupon sent in a listed campaign, and one per coupon redeemed.
SELECT household_key, campaign, true AS sent FROM fact_campaign_enrollment SEMI JOIN campaign_desc USING (campaign)
UNION ALL BY NAME SELECT household_key, campaign, true AS redeemed FROM fact_redemptions
