-- Each household's shopping dates, with the next one and the latest date of all.
SELECT household_key,
    date,
    lead(date) OVER (PARTITION BY household_key ORDER BY date) AS next_date,
    max(date) OVER () AS today
FROM (SELECT DISTINCT household_key, date FROM clean_transactions)
