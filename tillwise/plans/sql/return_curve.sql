SELECT days_away,
    count(*) AS spells_at_risk,
    count(*) FILTER (next_date - date = days_away) AS returned,
    product(1 - returned / spells_at_risk) OVER (ORDER BY days_away) AS still_away
FROM (SELECT *, unnest(generate_series(1, coalesce(next_date, today) - date))::INT AS days_away FROM visits)
GROUP BY days_away
