SELECT bin, 2 * (bin - 1) AS from_days, 2 * bin AS to_days, count(days_between) AS intervals
FROM (SELECT unnest(generate_series(1, 60))::INT AS bin)
LEFT JOIN purchase_intervals ON bin = if(days_between = 120, 60, days_between // 2 + 1)
GROUP BY bin
