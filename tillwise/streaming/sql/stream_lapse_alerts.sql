SELECT household_key, date + 15 AS alert_date, 'at_risk' AS alert, date AS last_purchase_date
FROM visits
WHERE coalesce(next_date, today + 1) > date + 15
UNION ALL SELECT household_key, date + 31, 'churned', date FROM visits WHERE coalesce(next_date, today + 1) > date + 31
UNION ALL SELECT household_key, next_date, 'won_back', date FROM visits WHERE next_date > date + 31
