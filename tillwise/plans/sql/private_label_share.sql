SELECT year, quarter, coalesce(sum(sales) FILTER (brand = 'Private') / nullif(sum(sales), 0), 0) AS private_label_share
FROM sales_lines
JOIN dim_calendar USING (date)
GROUP BY ALL
