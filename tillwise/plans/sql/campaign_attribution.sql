SELECT * EXCLUDE (campaign_type),
    coalesce((treatment_post - treatment_pre - control_post + control_pre) / nullif(control_pre, 0), 0) AS net_lift
FROM campaign_pre_post
