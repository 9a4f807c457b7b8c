SELECT *, coalesce(campaign_type_label, 'Other') AS campaign_type FROM dim_campaign
