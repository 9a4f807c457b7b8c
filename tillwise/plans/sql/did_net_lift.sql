SELECT * EXCLUDE (redeemer_lift, control_lift, net_lift, cannibalized),
    coalesce((treatment_post - treatment_pre - control_post + control_pre) / nullif(control_pre, 0), 0) AS net_lift
FROM did_lift_by_type
