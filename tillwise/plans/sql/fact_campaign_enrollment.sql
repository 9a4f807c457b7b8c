SELECT household_key, campaign, max(description) AS description FROM campaign_table GROUP BY ALL
