SELECT household_key,
    date,
    lag(date) OVER (PARTITION BY household_key ORDER BY date) AS prev_date,
    (date - prev_date)::INT AS days_between
FROM visits
QUALIFY prev_date IS NOT NULL
