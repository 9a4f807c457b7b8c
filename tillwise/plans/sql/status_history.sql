WITH daily AS (
    SELECT household_key, today, date + lapse AS day,
        CASE WHEN lapse <= 14 THEN 'Active' WHEN lapse <= 30 THEN 'At-Risk' ELSE 'Churned' END AS status,
        day - row_number() OVER (PARTITION BY household_key, status ORDER BY day)::INT AS run
    FROM (SELECT *, unnest(range(coalesce(next_date, today + 1) - date))::INT AS lapse FROM visits)
)
SELECT household_key, min(day) AS valid_from, max(day) AS valid_to, status, max(day) = today AS is_current
FROM daily
GROUP BY household_key, status, run, today
