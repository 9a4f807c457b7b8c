SELECT campaign,
    household_key,
    if(redeemers.campaign IS NULL, 'Control', 'Treatment') AS cohort,
    enrolments.campaign IS NOT NULL AS enrolled
FROM (SELECT * FROM fact_campaign_enrollment SEMI JOIN campaign_desc USING (campaign)) AS enrolments
FULL JOIN (
    SELECT DISTINCT campaign, household_key
    FROM fact_redemptions
    JOIN campaign_desc USING (campaign)
    WHERE day_no BETWEEN start_day AND end_day
) AS redeemers USING (campaign, household_key)
