WITH members AS (SELECT * FROM campaign_cohorts JOIN campaign_desc USING (campaign))
SELECT m.campaign,
    m.cohort,
    count(DISTINCT m.household_key) AS households,
    count(DISTINCT other.household_key) AS exposed_households,
    count(DISTINCT other.household_key) FILTER (other.cohort = 'Treatment') AS treated_elsewhere,
    exposed_households / households AS exposed_share
FROM members m
LEFT JOIN members other
    ON other.household_key = m.household_key
    AND other.campaign <> m.campaign
    AND other.start_day <= m.end_day + 30
    AND other.end_day >= m.start_day - 30
GROUP BY m.campaign, m.cohort
