SELECT candidates.*, count(household_key) AS households
FROM (VALUES (15, 7, 15), (30, 15, 30), (90, 60, 90)) AS candidates (threshold_days, window_start, window_end)
LEFT JOIN customer_current ON current_lapsed_days BETWEEN window_start AND window_end
GROUP BY ALL
