SELECT year,
    rfm_segment,
    coalesce(sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY year), 0), 0) AS segment_sales_contribution
FROM sales_lines
JOIN dim_calendar USING (date)
JOIN dim_rfm USING (household_key)
GROUP BY year, rfm_segment
