SELECT t.campaign,
    t.household_key,
    t.pre_sales,
    t.post_sales,
    c.household_key AS control_key,
    c.pre_sales AS control_pre,
    c.post_sales AS control_post,
    (t.post_sales - t.pre_sales - c.post_sales + c.pre_sales)::DECIMAL(20, 2) AS net_effect
FROM member_sales t
LEFT JOIN member_sales c ON c.campaign = t.campaign AND c.cohort = 'Control'
WHERE t.cohort = 'Treatment'
QUALIFY row_number() OVER (
    PARTITION BY t.campaign, t.household_key ORDER BY abs(t.pre_sales - c.pre_sales), c.household_key
) = 1
