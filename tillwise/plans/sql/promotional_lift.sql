-- Lines without a promotion record make up the row with a null display.
SELECT display, coalesce((units - baseline) / nullif(baseline, 0), 0) AS promotional_lift
FROM (
    SELECT display, coalesce(sum(quantity), 0) AS units, (SELECT sum(baseline_units) FROM baseline_units) AS baseline
    FROM sales_lines
    LEFT JOIN build_dim_promotion USING (product_id, store_id, week_no)
    GROUP BY display
)
