SELECT *,
    coalesce((treatment_post - treatment_pre) / nullif(treatment_pre, 0), 0) AS redeemer_lift,
    coalesce((control_post - control_pre) / nullif(control_pre, 0), 0) AS control_lift,
    redeemer_lift - control_lift AS net_lift,
    net_lift < 0 AS cannibalized
FROM (
    SELECT campaign_type,
        sum(treatment_pre)::DECIMAL(20, 2) AS treatment_pre,
        sum(treatment_post)::DECIMAL(20, 2) AS treatment_post,
        sum(control_pre)::DECIMAL(20, 2) AS control_pre,
        sum(control_post)::DECIMAL(20, 2) AS control_post
    FROM campaign_pre_post
    GROUP BY campaign_type
)
