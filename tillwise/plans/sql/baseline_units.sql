SELECT store_id, coalesce(sum(quantity) FILTER (display = '0' AND mailer = '0'), 0)::BIGINT AS baseline_units
FROM sales_lines
LEFT JOIN build_dim_promotion USING (product_id, store_id, week_no)
GROUP BY ALL
