SELECT household_key,
    year,
    CASE WHEN year_end - max(date) <= 14 THEN 'Active' WHEN year_end - max(date) <= 30 THEN 'At-Risk' ELSE 'Churned' END
        AS lifecycle_stage_dynamic
FROM sales_lines
JOIN (SELECT date, year, max(date) OVER (PARTITION BY year) AS year_end FROM dim_calendar) USING (date)
GROUP BY household_key, year, year_end
